import pytest

from tests.support import settings
from topicmill import cli
from topicmill.llm.jobs import COMMANDS


@pytest.fixture
def run(spark, capsys):
    def run_command(name, **options):
        with settings(
            spark, {key: spark.conf.get(key) for key in cli.DEFAULT_SETTINGS}
        ):
            cli.main(
                [name, *(f"--{option}={value}" for option, value in options.items())],
                COMMANDS,
            )
        return capsys.readouterr().out

    return run_command


def test_archive_pages_then_extract_with_filter(run, spark, generated, tmp_path):
    assert "response" in run(
        "archive-pages", pages=generated.location("pages"), archive=tmp_path / "archive"
    )
    run(
        "extract-pages",
        archive=tmp_path / "archive",
        output=tmp_path / "some",
        where="page_id IN (3, 200)",
    )
    assert sorted(
        row.page_id for row in spark.read.parquet(str(tmp_path / "some")).collect()
    ) == [3, 200]


def test_encode_decode_and_count_tokens(run, spark, tmp_path):
    spark.sql("SELECT 'Hello world' AS text").write.parquet(str(tmp_path / "given"))
    run("encode", documents=tmp_path / "given", output=tmp_path / "ids")
    run("decode", encoded=tmp_path / "ids", output=tmp_path / "texts")
    assert "|text|2 " in run("count-tokens", documents=tmp_path / "texts")
