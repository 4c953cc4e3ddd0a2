"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages but the last preserve the
input columns, whatever their names. Every stage processes the full text of each document and
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from marketframe.llm import decontamination, jobs, language, secret_scan, simhash
from marketframe.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The match threshold is calibrated on held-out documents. Unlabelled documents are filtered the
    same way and assigned a label. If no document is labelled, all texts with a letter are kept.
    """
    jobs.use_small_batches(spark)
    return language.filter_by_language(docs, language.fit_calibrated_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash of three-word shingles, keeping the smallest id in each cluster.

    Clusters are connected components of hashes within Hamming distance 2. Null and blank texts
    form one cluster. Rows with duplicate or null ids are distinguished by their text.
    """
    jobs.use_small_batches(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of the five-word shingles of a `benchmark` item.

    Items shorter than five words must match in full. Null texts and texts without words are kept.
    Duplicate rows are kept or dropped together.
    """
    jobs.use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be live, leaving widely copied examples unchanged.

    All rows are kept, including duplicates and null texts. A null source counts as a distinct owner.
    """
    return secret_scan.redact_secrets(docs, secret_scan.scan_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4,096 tokens.

    Null texts count as empty, duplicate rows are packed separately, and length ties are broken by id.
    """
    jobs.use_small_batches(spark)
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_live_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet.

    Each stage writes to its own subdirectory of `output_dir`, which defaults to a new scratch path.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
