"""Jobs over a folder of tables: each applies one operator to a whole table and returns a row per document or page.

Long outputs such as ids or texts are returned as counts and SHA-256 digests,
so that results of two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import context_mixing, exact_dedup, jaccard_join, mixing, page_text, quality_classifier, quality_rules, ranked_search, repeated_passages, secret_scan, sentencepiece_bpe, url_rules
from reelhouse.session import work_dir

#: DuckDB: groups of equal texts; the row with the largest id stays.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

#: Which web pages to take: no .net hosts but English pages of example.net, no German pages of example.com.
PAGE_RULES = (
    url_rules.Rule("block", "net"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the 32k byte-pair model in the folder that TOKENIZER_DIR names."""
    return sentencepiece_bpe.read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document, repeats counted."""
    plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, histogram distances and the verdict of the quality rules for each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.measure(docs, quality_rules.language_references(docs)).drop("text", "lang")


def token_round_trip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = sentencepiece_bpe.encode_and_decode(docs, tokenizer_model(model_path))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which copy of its text stays."""
    return exact_dedup.assign_owners(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose three-word runs overlap by 90 % or more, as connected components."""
    return jaccard_join.link_documents(read_table(spark, tables_dir, "documents"), length=3, percent=90)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality probability for each document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 5) == 0
    model = quality_classifier.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = quality_classifier.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of each document by word frequencies and by context mixing; a seventh of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _remainder("doc_id", 7) == 2
    scored = context_mixing.score_documents(docs, ~held_out)
    return scored.withColumn("held_out", held_out)


def _remainder(identifier: str, divisor: int) -> Column:
    """Splits ids evenly and for good: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col(identifier).cast("string")) % divisor


def main_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length in characters."""
    return page_text.extract(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets found in each document."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.FORMATS],
        F.sha2(_listed(_of_kinds(*secret_scan.FORMATS)), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages.find_passages(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page is taken, and the rule that decides."""
    return url_rules.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), PAGE_RULES).drop("url")


def ranked_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item, to see where its text has leaked."""
    path = f"{work_dir(spark, 'ranked-search')}/index"
    ranked_search.store_index(read_table(spark, tables_dir, "documents"), path)
    return ranked_search.search(spark, path, read_table(spark, tables_dir, "benchmark"), "item_id")


#: DuckDB: the longest of the page rules that fits each url decides.
PAGE_VERDICTS_SQL = """
WITH u AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, position('://' IN url) + 3) ELSE '' END AS rest FROM pages),
p AS (SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
             regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM u),
r AS (SELECT *, CASE WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
                     WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
                     WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
                     WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule FROM p)
SELECT page_id, host, path, rule, CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict FROM r
"""
