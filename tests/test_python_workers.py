"""Applying a saved model to new posts uses at most one Python worker per task."""

import re

import pytest

from topicmill.jobs import stem_vectors
from topicmill.plans import catalog


@pytest.mark.parametrize("name", ["new_post_tree_paths"])
def test_new_posts_are_stemmed_and_weighted_in_separate_tasks(
    awkward, name, monkeypatch, capsys
):
    def materialize_spy(df):
        df.explain()
        python_operators.append(
            re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out)
        )
        return original_materialize(df)

    original_materialize = stem_vectors.materialize
    python_operators = []
    monkeypatch.setattr(stem_vectors, "materialize", materialize_spy)
    assert awkward.run_again(catalog.queries()[name])
    assert python_operators == [["ArrowEvalPython"], ["MapInArrow"]]
