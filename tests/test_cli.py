"""Tests for the command-line interface."""

import inspect

import pytest

from tests.support import settings
from topicmill import cli


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments):
        with settings(
            spark, {name: spark.conf.get(name) for name in cli.DEFAULT_SETTINGS}
        ):
            cli.main(arguments)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("job", cli.COMMANDS)
def test_command_options_match_job_parameters(job):
    parameters = list(inspect.signature(job).parameters.values())[1:]
    required = [
        f"--{param.name.replace('_', '-')}=x"
        for param in parameters
        if param.default is param.empty
    ]
    options = vars(
        cli.build_parser().parse_args([job.__name__.replace("_", "-"), *required])
    )
    defaults = {
        param.name: "x" if param.default is param.empty else param.default
        for param in parameters
    }
    assert options == {"job": job, "show": 20, **defaults}


def test_jobs_can_be_chained(run, awkward, output):
    inputs = (
        f"--papers={awkward.location('papers')}",
        f"--requests={awkward.location('index_requests')}",
    )
    assert run("index-documents", *inputs, f"--output={output}", "--show=0") == ""
    assert "New sails" in run(
        "fetch-document", f"--papers={output}/index", "--project-id=alpha", "--doc-id=1"
    )


def test_runs_query_by_name(run, spark, awkward, output):
    assert "not_finite" in run(
        "query",
        "--name=vector_validation_report",
        f"--data-dir={awkward.folder}",
        f"--output={output}",
    )
    assert "status" in spark.read.parquet(output).columns
    with pytest.raises(SystemExit, match="unknown query"):
        run("query", "--name=nothing", f"--data-dir={awkward.folder}")
