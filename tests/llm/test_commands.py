"""End-to-end tests for the corpus CLI commands."""

import pytest

from tallyline.llm import queries
from tallyline.llm.__main__ import main
from tallyline.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import generate_text

TOKENIZER = resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def source(docs_of, tmp_path_factory):
    """Path to a synthetic input table with every column the commands require."""
    path = str(tmp_path_factory.mktemp("commands") / "input")
    docs_of(
        [generate_text(1, 50), generate_text(1, 50), generate_text(2, 50)]
    ).selectExpr(
        "*",
        "int(doc_id = 2) AS toxic",
        "doc_id AS vec_id",
        "array(1.0, doc_id) AS embedding",
        "to_json(named_struct('prompt', text)) AS record",
    ).write.parquet(
        path
    )
    return path


@pytest.mark.parametrize(
    "command, column, rows",
    [
        ("chats", "loss_spans", 3),
        ("languages", "lang_pred", 3),
        ("toxic --labels {source}", "score", 3),
        ("drop-copies", "text", 2),
        ("drop-near-copies --words 3", "text", 2),
        ("mix --weights web=1 --share 2", "words", 2),
        ("pack --tokenizer {tokenizer}", "ids", 1),
        ("shard --shards 2", "slot", 3),
    ],
)
def test_command_writes_output_table(spark, source, tmp_path, command, column, rows):
    name, *options = command.format(source=source, tokenizer=TOKENIZER).split()
    main([name, source, f"{tmp_path}/out", *options])
    assert spark.read.parquet(f"{tmp_path}/out").dropna(subset=column).count() == rows


def test_token_files_and_vector_index(spark, source, tmp_path):
    main(["tokens", source, f"{tmp_path}/ids", "--tokenizer", TOKENIZER])
    assert spark.read.orc(f"{tmp_path}/ids/tokens").count() == 3
    main(["index-vectors", source, f"{tmp_path}/index"])
    main(
        [
            "search-vectors",
            source,
            f"{tmp_path}/out",
            "--index",
            f"{tmp_path}/index",
            "--k",
            "1",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
    with pytest.raises(FileExistsError):
        main(["index-vectors", source, f"{tmp_path}/index"])
