"""Corpus operator jobs that read a directory of tables and apply production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    crc32,
    explode,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from marketframe.llm import (
    chat,
    collocations,
    decontamination,
    language,
    merkle,
    neighbours,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    urls,
)
from marketframe.llm.texts import text_hash
from marketframe.llm.token_counts import count_tokens
from marketframe.llm.tokenizer import tokenizer_path
from marketframe.session import apply_job_defaults

QUERY_STRIDE = 100
N_NEIGHBOURS = 10
N_SHARDS = 24
N_FOLDS = 5
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Each Arrow batch (up to 64 MB by default) is copied several times during transfer to Python.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size to limit Python worker memory, unless a cap is already set."""
    apply_job_defaults(spark, SMALL_BATCH_CONF)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session for small Arrow batches and read a Parquet file or directory."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    index = neighbours.build_index(embeddings, N_NEIGHBOURS)
    return neighbours.search(index, queries, N_NEIGHBOURS)


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations with the default template into segments with loss flags and errors."""
    return chat.format_segments(read_table(spark, data_dir, "conversations"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 4,096-token training sequences."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_pieces(docs, tokenizer_file, END_OF_DOCUMENT_ID)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret matches by kind, along with their corpus-wide verdicts.

    Each document is treated as a repository and its source as the owner. `spans` lists entries in
    `kind:start:end` format: one for each full match, then one for its value with the verdict as
    the kind. `base_sha256` is the digest of that list, excluding the verdict entries.
    """
    docs = read_table(spark, data_dir, "documents")
    base_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    all_kinds = [*base_kinds, *secret_scan.VERDICTS]

    def build_span(kind_col: str, start_col: str) -> Column:
        order = array_position(lit(all_kinds), col(kind_col)).alias("order")
        label = concat_ws(":", kind_col, start_col, "end").alias("label")
        return struct(
            col(start_col).alias("start"),
            order,
            "end",
            col(kind_col).alias("kind"),
            label,
        )

    def get_labels(*kinds: str) -> Column:
        matching_spans = F.filter("found", lambda span: span["kind"].isin(*kinds))
        return coalesce(matching_spans["label"], array().cast("array<string>"))

    exploded_span = explode(
        array(build_span("kind", "start"), build_span("verdict", "value_start"))
    ).alias("span")
    spans = secret_scan.scan_secrets(docs).select("doc_id", "text_hash", exploded_span)
    sorted_spans = sort_array(collect_set("span")).alias("found")
    doc_keys = docs.select("doc_id", text_hash())
    return secret_scan.join_by_text(
        doc_keys, spans.groupBy("doc_id", "text_hash").agg(sorted_spans)
    ).select(
        "doc_id",
        *(
            size(get_labels(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(array_join(get_labels(*base_kinds), ","), 256).alias("base_sha256"),
        array_join(get_labels(*all_kinds), ",").alias("spans"),
        *(
            size(get_labels(kind)).cast("long").alias(f"n_{kind}")
            for kind in ("live", "example")
        ),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of roughly equal byte size.

    The `law` column records that shards are balanced by bytes. `grown_shard` is always null
    because adding a shard would move every shard boundary.
    """
    sharded = sharding.assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair documents with benchmark items when they contain 80%+ of the item's 5-word shingles."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as blocked if `blocked_urls` lists a variant of its URL, else as allowed."""
    pages, blocklist = (
        read_table(spark, data_dir, name) for name in ("pages", "blocked_urls")
    )
    return urls.filter_urls(pages, blocklist)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on all but the 20% flagged as `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
    predictions = language.identify_languages(
        docs, language.fit_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 1,024 tokens."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, per-source boilerplate lines and filter verdict."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that pass the quality rules, with per-source boilerplate lines removed."""
    return quality.clean_documents(read_table(spark, data_dir, "documents"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words with at least 100 occurrences."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion proof along with the Merkle root of the corpus."""
    manifest = merkle.build_manifest(read_table(spark, data_dir, "documents"))
    root = lit(manifest.root()).cast("string")
    return merkle.build_inclusion_proofs(manifest).withColumn("root", root)
