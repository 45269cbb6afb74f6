"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. All but the last return the ``documents`` schema, dropping extra columns to avoid name collisions.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from blotter.llm.decontamination import drop_contaminated
from blotter.llm.language_id import drop_rejected, train_identifier
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.repeats import remove_repeats
from blotter.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from blotter.sources.tables import write_table
from blotter.workspace import ScratchSpace, new_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents, and drop documents that match no known language.

    Null texts, empty texts and texts without letters are dropped too. A null ``lang`` only excludes a row from
    training. Retained rows are unchanged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_rejected(docs, train_identifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate texts and duplicate rows, keeping the lowest id. Texts without words are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of duplicated passages of 35 or more words, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Texts without duplicated passages, including nulls, are unchanged.
    """
    return remove_repeats(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk with its token ids and position.

    Null text is treated as empty.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each as Parquet, and return the final result.

    The result is written to ``output_dir``, which defaults to a new folder under the checkpoint directory.
    Intermediate outputs are deleted.
    """
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return write_table(
            last_stage(spark, docs, sf_dir),
            output_dir or new_folder(spark, "packed-corpus"),
        )
