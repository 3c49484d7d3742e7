"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Null text is treated as empty, other nulls pass through,
and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from intake_analytics.llm.credentials import redact_secrets
from intake_analytics.llm.decontamination import drop_contaminated
from intake_analytics.llm.near_duplicates import drop_near_duplicates
from intake_analytics.llm.pieces import encode_texts, load_codec
from intake_analytics.llm.quality import drop_low_quality
from intake_analytics.llm.tables import frugal_disk, read_benchmark, read_documents
from intake_analytics.session import build_session
from intake_analytics.sources.scratch import make_iterative_materializer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty, fail a quality rule or come from a low-quality source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the ``benchmark`` table."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[SECRET]`` and recompute ``n_chars``, keeping every row."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ids and flag whether they match the reference tokenizer and round-trip."""
    return encode_texts(docs, load_codec(spark), verify=True)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_documents(spark, sf_dir)
    materialize = make_iterative_materializer(spark)
    with frugal_disk(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
