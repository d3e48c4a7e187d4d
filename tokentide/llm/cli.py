"""Run a corpus preparation step on Parquet tables from a shell or spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tokentide.functions.sql import named_columns
from tokentide.llm.archive.warc import WebArchive, write_archive
from tokentide.llm.dedup.exact import drop_exact_duplicates, exact_duplicates
from tokentide.llm.dedup.near import drop_near_duplicates, near_duplicates
from tokentide.llm.dedup.passages import drop_repeats
from tokentide.llm.fingerprints import match_fingerprints
from tokentide.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from tokentide.llm.sharding import ShardedCorpus, write_shards
from tokentide.llm.tokenizers.sentence_pieces import decode_pieces, encode_pieces
from tokentide.llm.tokenizers.token_counts import count_tokens
from tokentide.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tokentide.runtime import build_session


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return assemble_sequences(
        pack_pieces(chunk_documents(docs, tokenizer_path, capacity, end_id), capacity)
    )


def shard(docs: DataFrame, root: str, shards: int) -> DataFrame:
    """Write the documents to shards under a new root directory and return the shard sizes."""
    return _get_shard_sizes(write_shards(docs, root, shards))


def reshard(spark: SparkSession, root: str, shards: int) -> DataFrame:
    """Rebalance a corpus across the given number of shards, limiting data movement, and return the shard sizes."""
    corpus = ShardedCorpus.latest(spark, root)
    return _get_shard_sizes(corpus.reshard(corpus.equal_capacities(shards)))


def archive(pages: DataFrame, root: str) -> DataFrame:
    """Write the pages to indexed WARC files under a new root, then read them back and count records by type."""
    return (
        write_archive(pages, root)
        .read_all()
        .groupBy("record_type")
        .agg(*named_columns(records="count(*)"))
    )


def look_up(spark: SparkSession, root: str, urls: DataFrame) -> DataFrame:
    """Fetch the archived captures of the given URLs, including their payloads."""
    web_archive = WebArchive(spark, root)
    return web_archive.with_payloads(web_archive.look_up(urls))


FILTER_COMMANDS = (train_toxicity, score_toxicity, drop_toxic)
DEDUP_COMMANDS = (
    exact_duplicates,
    drop_exact_duplicates,
    near_duplicates,
    drop_near_duplicates,
    match_fingerprints,
    drop_repeats,
)
TOKENIZER_COMMANDS = (count_tokens, encode_pieces, decode_pieces, pack)
STORAGE_COMMANDS = (shard, reshard, archive, look_up)

# Table parameters, passed as Parquet paths, mapped to a description of their required contents.
_TABLE_PARAMETERS = {
    "docs": "doc_id and text",
    "confirmed": "the doc_id of each document known to be toxic",
    "model": "the output of train_toxicity",
    "rows": "ids, as encode_pieces gives them",
    "pages": "page_id, url and html",
    "urls": "url",
}

# Other parameters exposed as command-line options, mapped to (type, help text).
_OPTIONS = {
    "prior": (float, "the share of all documents that is toxic"),
    "most_examples": (
        int,
        "the most confirmed documents to fit on, and the most unlabelled ones",
    ),
    "threshold": (float, "the score from which a document goes"),
    "shingle_words": (int, "the words in a shingle"),
    "percent": (int, "the least Jaccard similarity of near copies"),
    "miss_rate": (float, "how often a pair right at that similarity may be overlooked"),
    "band_width": (int, "the fingerprint values in a band"),
    "match_bytes": (int, "the shortest repeat that goes"),
    "tokenizer_path": (
        str,
        "a byte-level BPE file; by default the one in TOKENIZER_DIR",
    ),
    "model_path": (
        str,
        "a SentencePiece BPE file; by default the one in TOKENIZER_DIR",
    ),
    "limit": (int, "the most tokens that a document should have"),
    "capacity": (int, "the tokens in a sequence"),
    "end_id": (int, "the token that ends a document"),
    "root": (str, "the folder of the shards or the archive"),
    "shards": (int, "the number of shards"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print its result or write it to Parquet."""
    args = build_parser().parse_args(argv)
    result = _run_command(spark or build_session(), args)
    if args.output:
        result.write.parquet(args.output, compression="zstd")
    else:
        result.show(args.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, derived from its docstring and signature."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of printing",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="tokentide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (
        *FILTER_COMMANDS,
        *DEDUP_COMMANDS,
        *TOKENIZER_COMMANDS,
        *STORAGE_COMMANDS,
    ):
        description = inspect.getdoc(command)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            command.__name__,
            parents=[common_parser],
            help=summary,
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in inspect.signature(command).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name in _TABLE_PARAMETERS:
            parser.add_argument(
                flag,
                required=True,
                metavar="PATH",
                help=f"a Parquet table with {_TABLE_PARAMETERS[name]}",
            )
        elif name in _OPTIONS:
            arg_type, help_text = _OPTIONS[name]
            if default not in (None, parameter.empty):
                help_text += f" (default: {default})"
            parser.add_argument(
                flag,
                type=arg_type,
                required=default is parameter.empty,
                default=default,
                help=help_text,
            )


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    available_args = {"spark": spark, **vars(args)}
    kwargs = {
        name: (
            spark.read.parquet(available_args[name])
            if name in _TABLE_PARAMETERS
            else available_args[name]
        )
        for name in inspect.signature(args.command).parameters
        if name in available_args
    }
    if "model" in kwargs:
        kwargs["model"] = ToxicityModel.from_table(kwargs["model"])
    result = args.command(**kwargs)
    return result.to_table(spark) if isinstance(result, ToxicityModel) else result


def _get_shard_sizes(corpus: ShardedCorpus) -> DataFrame:
    size_metrics = named_columns(
        files="count(DISTINCT file)", rows="sum(rows)", bytes="sum(bytes)"
    )
    return corpus.manifest().groupBy("shard").agg(*size_metrics).orderBy("shard")
