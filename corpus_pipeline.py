"""Convert raw documents to packed training tokens: python corpus_pipeline.py CORPUS OUTPUT

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns, including any extra ones. Every stage returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jobs import tokenise_with_checksums
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.personal_data import sanitise
from tallyhouse.llm.quality_classifier import drop_low_quality
from tallyhouse.session import build_session, materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus's labels table.

    Null text is scored as an empty string, and duplicate rows are kept or dropped together. If
    there are no labels, all documents are kept.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Identical rows are kept once, and null ids sort last. All rows with null or empty text are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the corpus's benchmark table.

    Rows with null or empty text are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and terms that reveal it, and recompute ``n_chars`` if present.

    No rows are dropped, and null text remains null.
    """
    masked = sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning each piece's token ``ids`` and sequence position.

    Every row is packed. Null or empty text produces only the end token.
    """
    return pack_pieces(tokenise_with_checksums(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
