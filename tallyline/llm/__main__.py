"""Run one corpus operator from a Parquet table to a new output folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyline.llm import (
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    packing,
    sharding,
    token_files,
    toxicity,
    vector_search,
)
from tallyline.llm.chat_layouts import normalize_chat_records
from tallyline.llm.chat_template import format_chats
from tallyline.session import get_session, tune_shuffle_partitions
from tallyline.sources.files import require_absent
from tallyline.sources.workspace import scratch_scope

PARSER = argparse.ArgumentParser(prog="tallyline.llm", description=__doc__)
_SUBPARSERS = PARSER.add_subparsers(required=True, metavar="job")
_TOKENIZER_ARG_SPEC = {
    "required": True,
    "help": "a JSON file of the tokenizers library",
}


def register_job(**options: dict):
    """Make a function of ``(rows, args)`` a subcommand. Rows that it returns are saved."""

    def register(run):
        parser = _SUBPARSERS.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__
        )
        parser.set_defaults(run=run)
        parser.add_argument("input")
        parser.add_argument("output")
        for name, details in options.items():
            parser.add_argument(f"--{name}", **details)
        return run

    return register


def _build_numeric_arg_spec(default: float) -> dict:
    return {"type": type(default), "default": default, "help": "default: %(default)s"}


def _source_weight(argument: str) -> tuple[str, float]:
    source, _, weight = argument.rpartition("=")
    return source, float(weight)


@register_job()
def chats(records: DataFrame, args):
    """Format the JSON chat in column 'record' as training text with a loss mask."""
    return format_chats(normalize_chat_records(records))


@register_job()
def languages(docs: DataFrame, args):
    """Learn the languages of the rows with a 'lang', and add a prediction to every row."""
    return language_id.identify_languages(docs, language_id.fit_language_model(docs))


@register_job(labels={"required": True, "help": "a Parquet table of doc_id and toxic"})
def toxic(docs: DataFrame, args):
    """Learn from labels, and add a toxicity score to every row."""
    model = toxicity.fit_toxicity(docs, docs.sparkSession.read.parquet(args.labels))
    return toxicity.score_toxicity(docs, model)


@register_job()
def drop_copies(docs: DataFrame, args):
    """Keep one row of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


@register_job(
    words=_build_numeric_arg_spec(near_dedup.Similarity.shingle_words),
    percent=_build_numeric_arg_spec(80),
)
def drop_near_copies(docs: DataFrame, args):
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_copies(
        docs, near_dedup.Similarity(args.words, args.percent)
    )


@register_job(
    weights={
        "required": True,
        "nargs": "+",
        "type": _source_weight,
        "metavar": "SOURCE=WEIGHT",
    },
    share=_build_numeric_arg_spec(1.0),
    shards=_build_numeric_arg_spec(mixing.NUM_SHARDS),
)
def mix(docs: DataFrame, args):
    """Save the blocks of words of a mix of the sources."""
    return mixing.plan_mix(
        docs, dict(args.weights), args.share, shards=args.shards
    ).blocks()


@register_job(
    tokenizer=_TOKENIZER_ARG_SPEC,
    capacity=_build_numeric_arg_spec(packing.MAX_SEQUENCE_TOKENS),
)
def pack(docs: DataFrame, args):
    """Save the documents as packed sequences of token ids."""
    return packing.pack_documents(docs, args.tokenizer, args.capacity).sequences()


@register_job(tokenizer=_TOKENIZER_ARG_SPEC)
def tokens(docs: DataFrame, args):
    """Save the documents' token ids as indexed ORC files."""
    token_files.write_tokens(docs, args.output, args.tokenizer)


@register_job(shards=_build_numeric_arg_spec(16), seed=_build_numeric_arg_spec(0))
def shard(docs: DataFrame, args):
    """Shuffle the rows reproducibly into shards."""
    sharding.write_shards(
        sharding.assign_shards(docs, args.shards, args.seed), args.output
    )


@register_job()
def index_vectors(embeddings: DataFrame, args):
    """Save a graph index of the 'embedding' of every 'vec_id'."""
    vector_search.build_index(embeddings, args.output)


@register_job(index={"required": True}, k=_build_numeric_arg_spec(20))
def search_vectors(queries: DataFrame, args):
    """Save the k indexed vectors with the largest inner product with each input row."""
    index = vector_search.load_index(queries.sparkSession, args.index)
    return vector_search.find_nearest_neighbours(index, queries, args.k)


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, then start Spark and run the job."""
    args = PARSER.parse_args(argv)
    spark = get_session()
    require_absent(spark, args.output)
    tune_shuffle_partitions(spark, args.input)
    with scratch_scope(spark):
        result = args.run(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.output)


if __name__ == "__main__":
    main()
