"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve the input columns, recomputing ``n_chars`` where text was removed. ``run`` materializes
each stage's output as Parquet in the cluster's shared directory, so losing an executor only
requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, struct, when

from frostline.llm.corpus import load
from frostline.llm.decontamination import decontaminate
from frostline.llm.language import identify_languages, train_language_model
from frostline.llm.packing import tokenize_and_split, pack_pieces
from frostline.llm.scratch import store
from frostline.llm.simhash import drop_near_duplicates
from frostline.llm.suffix_dedup import remove_repeated_bytes
from frostline.session import build_session

MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in which a single language accounts for at least half of the text.

    The language model is trained on rows with a ``lang`` label; if there are none, the result is
    empty. Null texts and texts with no letters are dropped. Rows are scored independently, so
    duplicates are either all kept or all dropped.
    """
    identified = identify_languages(_nest_columns(docs), train_language_model(docs))
    filtered = identified.filter(col("score") >= MIN_LANGUAGE_SHARE)
    return _restore_columns(filtered, lit(False), col("text"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the earliest row of each cluster.

    Documents are linked if their SimHashes over 4-word shingles differ by at most 4 bits.
    Duplicate rows form one cluster, as do all texts with no words, including nulls.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, extended to character boundaries.

    A document is dropped if all of its text is removed. A document with no matches is unchanged,
    even if its text is null or empty. Rows with the same id are not deduplicated against each
    other.
    """
    deduplicated = remove_repeated_bytes(_nest_columns(docs), whole_characters=True)
    filtered = deduplicated.filter("n_removed = 0 OR n_removed < n_bytes")
    return _restore_columns(
        filtered, col("n_removed") > 0, col("kept_bytes").cast("string")
    )


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Rows are processed independently. A row with no hits is unchanged, even if its text is null or
    empty.
    """
    scanned = decontaminate(_nest_columns(docs), load(spark, data_dir, "benchmark"))
    return _restore_columns(
        scanned.filter(~col("discard")), col("n_hit") > 0, col("kept_text")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and pack those into 2,048-token sequences.

    Returns one row per piece with its token ``ids`` and its position in a sequence. A null or empty
    text yields a single one-token piece. ``doc_id`` is the only input column retained.
    """
    return pack_pieces(tokenize_and_split(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", cut_benchmark),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Empty input yields an empty result."""
    docs, previous_table = load(spark, data_dir), None
    for name, stage in STAGES:
        table = store(stage(spark, docs, data_dir), name)
        if previous_table:
            previous_table.drop()
        docs, previous_table = table.rows, table
    return docs


def main() -> None:
    """Run the pipeline over a folder with documents.parquet and benchmark.parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the packed pieces, in Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _restore_columns(
    docs: DataFrame, is_modified: Column, new_text: Column
) -> DataFrame:
    """Unnest the original columns, updating ``text`` and ``n_chars`` for modified rows."""
    row = col("row").withField(
        "text", when(is_modified, new_text).otherwise(col("text"))
    )
    if "n_chars" in (row_schema := docs.schema["row"].dataType).names:
        length = F.length(new_text).cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_modified, length).otherwise(col("row.n_chars"))
        )
    return docs.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
