"""Queries that apply each operator to a full table in a corpus directory. Each takes ``(spark, data_dir)``.

The SQL constant next to a query is its DuckDB reference implementation, and the tests compare their results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.llm.bpe import encode_texts
from twotrack.llm.jaccard import jaccard_join
from twotrack.llm.line_dedup import drop_common_lines
from twotrack.llm.mixing import mix_sources
from twotrack.llm.pieces import use_small_batches
from twotrack.llm.quality import LINE_RULES, assess_quality
from twotrack.llm.search import build_index, quantize, top_k
from twotrack.llm.sharding import shard_names, write_shards
from twotrack.llm.token_counts import count_tokens
from twotrack.llm.toxicity import score_toxicity, train_toxicity
from twotrack.llm.vocabularies import tokenizer_file
from twotrack.llm.warc import list_archived_pages, write_warc
from twotrack.runtime import scratch_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
N_SHARDS = 64


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from ``data_dir``: documents, labels, pages or embeddings."""
    return spark.read.parquet(storage.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that are not in the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return one row per page."""
    archive_dir = scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return list_archived_pages(spark, archive_dir)


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, i, 5))::INT + 1]
                        FOR i IN range(1, 161, 5)], '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM payloads
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards and return each document's shard assignment."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded_df = write_shards(
        documents, scratch_folder(spark, "shards"), shard_names(N_SHARDS)
    )
    return sharded_df.select(
        "doc_id",
        "slot",
        "shard",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    use_small_batches(spark)
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents, train_toxicity(documents, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token IDs and decoded text."""
    use_small_batches(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_texts(
        documents, tokenizer_file(ENCODING_RANKS), packed=True, decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return line counts and a digest of the remaining text."""
    cleaned_df = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth embedding, by inner product of the quantised vectors."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k(build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, pass/fail flags and line removal statistics."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(f"n_{rule}_lines" for rule in LINE_RULES),
        "lost_share",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a corpus-sized mix with near-uniform weights and at most four epochs."""
    mixed_df = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixed_df.select(
        "doc_id", "source", "epoch", "n_tokens", "position", "weight", "exponent"
    )
