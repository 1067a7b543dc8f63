"""Apply a corpus operator to a Parquet table, and write the result to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rewardlens.llm import bpe, pii
from rewardlens.llm.exact_dedup import Deduplicator
from rewardlens.llm.minhash import minhash_duplicates
from rewardlens.llm.mixing import SourceMix
from rewardlens.llm.near_dedup import SHINGLE_WORDS, SIMILARITY_PERCENT, near_duplicates
from rewardlens.llm.periodic_runs import (
    MIN_REPEATS,
    MIN_RUN_WORDS,
    collapse_periodic_runs,
)
from rewardlens.llm.quality import evaluate_quality
from rewardlens.llm.secret_scan import find_secrets
from rewardlens.llm.selection import exclude_rejected
from rewardlens.llm.spelling import (
    MIN_WORD_LENGTH,
    extract_words,
    find_spelling_variants,
)
from rewardlens.llm.starter_labels import (
    generate_labelled_sentences,
    generate_labelled_urls,
)
from rewardlens.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages
from rewardlens.llm.token_store import write_tokens
from rewardlens.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from rewardlens.session import build_session, use_environment_credentials
from rewardlens.sources import folders
from rewardlens.sources.scratch import Workspace, new_scratch_path

# A command returns the DataFrame to write, or None if it writes the output itself.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command. Fails if the output path already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = spark or build_session(f"rewardlens.llm {options.command}")
    use_environment_credentials(spark)
    if folders.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    with Workspace(spark):
        if (
            result_df := options.run(spark.read.parquet(options.input), options)
        ) is not None:
            result_df.write.parquet(options.output)


def _quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return exclude_rejected(
        docs, evaluate_quality(docs, _read_labels(docs, options), risk=options.risk)
    )


def _exact_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate documents with identical text."""
    state_path = options.state or new_scratch_path(docs.sparkSession, "dedup")
    return (
        Deduplicator(docs.sparkSession, options.input, state_path)
        .catch_up()
        .documents()
    )


def _near_dedup(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    find_duplicates = minhash_duplicates if options.minhash else near_duplicates
    return exclude_rejected(
        docs, find_duplicates(docs, width=options.width, percent=options.percent)
    )


def _passages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(docs, width=options.width)


def _periodic_runs(docs: DataFrame, options: Namespace) -> DataFrame:
    """Collapse consecutive repeats of a word sequence to a single occurrence."""
    return collapse_periodic_runs(
        docs, shortest=options.shortest, repeats=options.repeats
    )


def _spellings(docs: DataFrame, options: Namespace) -> DataFrame:
    """Map spelling variants to their much more frequent canonical forms."""
    min_length = options.shortest
    return find_spelling_variants(
        extract_words(docs, shortest=min_length), shortest=min_length
    )


def _personal_data(docs: DataFrame, options: Namespace) -> DataFrame:
    """Detect spans of personal data (PII) in each document."""
    labelled_df = (
        _read_labels(docs, options)
        if options.labels
        else generate_labelled_sentences(docs)
    )
    return pii.find_personal_data(docs, pii.train_tagger(labelled_df))


def _secrets(docs: DataFrame, options: Namespace) -> DataFrame:
    """Detect spans containing credentials in each document."""
    return find_secrets(docs)


def _urls(pages: DataFrame, options: Namespace) -> DataFrame:
    """Allow or block each page by its URL."""
    rules = [
        Rule(action, host.lower(), f"/{path}")
        for action in (ALLOW, BLOCK)
        for host, _, path in (rule.partition("/") for rule in getattr(options, action))
    ]
    labelled_df = (
        _read_labels(pages, options)
        if options.labels
        else generate_labelled_urls(pages.sparkSession)
    )
    return classify_urls(pages, rules, UrlModel(labelled_df))


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Downsample or upsample each source to match its target weight."""
    mix = SourceMix(
        docs, dict(options.weights), most_epochs=options.epochs, seed=options.seed
    )
    return mix.documents()


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Encode text as token ids."""
    return bpe.encode(docs, options.tokenizer)


def _decode(encoded: DataFrame, options: Namespace) -> DataFrame:
    """Decode token ids to text."""
    return bpe.decode(encoded, options.tokenizer)


def _store_tokens(docs: DataFrame, options: Namespace) -> None:
    """Write all token ids, in order, to a compressed store."""
    write_tokens(docs, options.output, options.tokenizer)


def _read_labels(df: DataFrame, options: Namespace) -> DataFrame:
    return df.sparkSession.read.parquet(options.labels)


def _parse_weight(setting: str) -> tuple[str, float]:
    source, weight = setting.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m rewardlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "-i", "--input", required=True, help="a Parquet file or folder"
        )
        subparser.add_argument("-o", "--output", required=True, help="a new folder")
        return subparser

    quality_parser = add_command("quality", _quality)
    quality_parser.add_argument(
        "--labels", required=True, help="a Parquet table of doc_id and quality"
    )
    quality_parser.add_argument(
        "--risk",
        type=float,
        default=0.05,
        help="the share of good documents that may be lost",
    )
    add_command("exact-dedup", _exact_dedup).add_argument(
        "--state",
        help="a folder to keep the state in, so that a later run digests only new files",
    )
    near_dedup_parser = add_command("near-dedup", _near_dedup)
    near_dedup_parser.add_argument(
        "--width", type=int, default=SHINGLE_WORDS, help="words in a shingle"
    )
    near_dedup_parser.add_argument(
        "--percent", type=int, default=SIMILARITY_PERCENT, help="least similarity"
    )
    near_dedup_parser.add_argument(
        "--minhash", action="store_true", help="find the pairs by MinHash signatures"
    )
    add_command("passages", _passages).add_argument(
        "--width", type=int, default=WINDOW_WORDS, help="words in the shortest passage"
    )
    runs_parser = add_command("periodic-runs", _periodic_runs)
    runs_parser.add_argument(
        "--shortest", type=int, default=MIN_RUN_WORDS, help="fewest words in a run"
    )
    runs_parser.add_argument(
        "--repeats", type=int, default=MIN_REPEATS, help="fewest periods in a run"
    )
    add_command("spellings", _spellings).add_argument(
        "--shortest", type=int, default=MIN_WORD_LENGTH, help="fewest letters in a word"
    )
    add_command("personal-data", _personal_data).add_argument(
        "--labels",
        help="a Parquet table of text and spans, in place of made-up examples",
    )
    add_command("secrets", _secrets)
    urls_parser = add_command("urls", _urls)
    urls_parser.add_argument(
        "--labels",
        help="a Parquet table of url and blocked, in place of made-up examples",
    )
    for action in (ALLOW, BLOCK):
        urls_parser.add_argument(
            f"--{action}", nargs="+", default=[], metavar="HOST/PATH"
        )
    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--weights",
        nargs="+",
        type=_parse_weight,
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix_parser.add_argument(
        "--epochs", type=float, default=3.0, help="most repetitions of a source"
    )
    mix_parser.add_argument("--seed", type=int, default=0)
    for name, handler in {
        "encode": _encode,
        "decode": _decode,
        "store-tokens": _store_tokens,
    }.items():
        add_command(name, handler).add_argument(
            "--tokenizer", help="a byte-level BPE file"
        )
    return parser
