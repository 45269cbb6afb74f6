"""Per-document token counts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length, zeroifnull

from blotter.llm.batches import split_columns_by_bytes, limit_arrow_batch_size
from blotter.llm.tables import read_corpus_table, select_texts
from blotter.llm.tokenizer import broadcast_tokenizer


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, limit: int = 512
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` for each ``(doc_id, text)`` row.

    An Arrow UDF tokenizes batches of equal byte size, split only at token boundaries, and returns just the counts.
    No shuffle is required.

    Null texts count as zero bytes and zero tokens. Texts are never truncated. Duplicate rows and rows with null ids
    are preserved. Other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    load_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def token_count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder()
        for texts in split_columns_by_bytes(columns):
            yield pa.array(encoder.lengths(texts))

    n_bytes = zeroifnull(octet_length("text")).cast("long")
    counts = select_texts(docs).select(
        "doc_id", n_bytes.alias("n_bytes"), token_count("text").alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return byte and token counts for every document, flagging those over 512 tokens."""
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer_path)
