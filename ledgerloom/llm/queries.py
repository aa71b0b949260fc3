"""Corpus queries over a directory of tables, each exposed as a function of ``(spark, data_dir)``.

``documents``   ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
``labels``      ``doc_id``, ``quality`` (1 good, 0 bad), for a subset of the documents
``embeddings``  ``vec_id``, ``embedding``, ``label``
``pages``       ``page_id``, ``url``, ``html``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    struct,
)

from ledgerloom.llm import (
    byte_bpe,
    embeddings,
    html_text,
    mixing,
    passages,
    quality,
    simhash,
)
from ledgerloom.llm.corpus import (
    add_lookup_column,
    deduplicate_by_id,
    read_table,
    tokenizer_path,
)
from ledgerloom.llm.token_store import TokenStore, write_token_store
from ledgerloom.plans.ranking import number_rows
from ledgerloom.plans.scratch import materialize, scratch_path

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Standard mix: weights are assigned round-robin to sources sorted by name, nulls last. The total
# budget is 1.5x the corpus size, and each source's sampling rate is capped at 2x.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE, MAX_RATE = 1.5, 2.0


def token_shards(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then fetch each by key and summarize its tokens."""
    docs = read_table(spark, data_dir, "documents")
    path = scratch_path(spark, "tokens")
    write_token_store(docs, path, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID)
    stored = TokenStore.open(path).fetch(docs.select("doc_id").distinct(), raw=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and count the removed words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_words = aggregate(
        "passages", lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    cleaned = passages.remove_repeated_passages(docs)
    return cleaned.select(
        "doc_id", "text", removed_words.alias("removed_words"), "passages"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and its sampled words."""
    docs = deduplicate_by_id(read_table(spark, data_dir, "documents"), "doc_id")
    source = col("source").cast("string")
    doc_sizes = materialize(
        docs.select("doc_id", source, mixing.word_count("text").alias("size"))
    )
    rates = compute_standard_rates(doc_sizes, col("size"))
    sampled_sizes = (
        mixing.resample_by_source(doc_sizes, rates)
        .groupBy("doc_id")
        .agg(F.sum("size").alias("taken"))
    )
    source_totals = rates.select(mixing.source_key(), struct("source_size", "target"))
    return (
        add_lookup_column(doc_sizes, "totals", mixing.source_key(), source_totals)
        .join(sampled_sizes, "doc_id", "left")
        .select("doc_id", "size", "totals.*", "taken", "source")
        .fillna(0, ["taken"])
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it passes the filter."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.score_quality(docs, labels, *document_site_columns())


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of same-label near duplicates and the minimum id in its group."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= {embeddings.SIMILARITY_THRESHOLD} END
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, min(origin) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    length = F.length("text").cast("long").alias("n_chars")
    return html_text.extract_text(pages).select("page_id", "url", "text", length)


def document_site_columns() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since documents have no URL."""
    return col("source"), col("lang")


def compute_standard_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute the target size and sampling rate of each source in the standard mix."""
    source_sizes = materialize(mixing.compute_source_sizes(docs, size))
    ranked = number_rows(source_sizes, "rank", [asc_nulls_last("source")])
    weight = lit(list(SOURCE_WEIGHTS))[(col("rank") - 1) % len(SOURCE_WEIGHTS)]
    return mixing.add_sampling_rates(
        ranked.withColumn("weight", weight), MIX_SCALE, MAX_RATE
    )


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's byte-level token ``ids``, with digests of the ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return byte_bpe.round_trip(docs, ranks).select(
        "doc_id",
        (octet_length("raw_ids") / 4).cast("long").alias("n_tokens"),
        sha2("raw_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
