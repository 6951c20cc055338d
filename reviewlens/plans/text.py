"""Text preparation at corpus scale: tokens, stop words, stems, the
vocabulary, id encoding, splits, context windows, n-grams, TF-IDF weights
and class balancing.

Token arrays stay in order through every step; lookups against the stop
word, stem and vocabulary tables go through ``reviewlens.operators.lookup``,
which puts these dictionaries into the plan.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions import seeded_unit, strip_markup, tokens_of
from reviewlens.operators import (
    drop_listed_tokens,
    encode_listed_tokens,
    rank_within_group,
    replace_listed_tokens,
    top_n_per_group,
)

SPLIT_SEED = 6490
# Balancing draws on its own seed, or a later split would find one side only.
BALANCE_SEED = 3517
SPLIT_SHARES = (0.2, 0.4)  # train, valid; the rest is test
CONTEXT_WIDTH = 3
VOCABULARY_SIZE = 5000


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Lower-case word tokens of every review with text, repeats included."""
    return reviews.where(F.col("text").isNotNull()).select("review_id", tokens_of("text").alias("tokens"))


def remove_stop_words(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Review tokens without stop words; order and repeats of the rest kept."""
    tokens = reviews.where(F.col("text").isNotNull()).select("review_id", tokens_of("text").alias("filtered"))
    return drop_listed_tokens(tokens, "filtered", stop_words, "word")


def normalize_corpus(labelled: DataFrame, stop_words: DataFrame, stem_terms: DataFrame) -> DataFrame:
    """Normalised, stemmed tokens of every labelled text with text.

    Paragraph markup becomes a space, text is lower-cased and split into
    word tokens, stop words are dropped and listed tokens replaced by their
    stems.
    """
    tokens = labelled.where(F.col("text").isNotNull()).select(
        "text_id", "label", tokens_of(strip_markup("text")).alias("tokens")
    )
    tokens = drop_listed_tokens(tokens, "tokens", stop_words)
    return replace_listed_tokens(tokens, "tokens", stem_terms)


def build_vocabulary(corpus: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent tokens (ties by token), ids from 2.

    Ids 0 and 1 are kept for padding and unknown tokens.  The ranking runs
    over at most ``size`` rows after a distributed top-k.
    """
    counts = (
        _explode_present(corpus, "tokens", "token")
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = [F.desc("count"), F.asc("token")]
    top = counts.orderBy(*order).limit(size).withColumn("_all", F.lit(0))
    return top_n_per_group(top, ["_all"], order, size, "_rank").select(
        "token", "count", (F.col("_rank") + 1).cast("int").alias("id")
    )


def encode_tokens(corpus: DataFrame, vocabulary: DataFrame, pad_to: int | None = None) -> DataFrame:
    """Each text's tokens as vocabulary ids in order; 1 for unknown tokens.

    With ``pad_to`` the id list is padded on the right with 0 up to that
    length; ``length`` is always the number of tokens.
    """
    out = encode_listed_tokens(corpus, "tokens", vocabulary, "token", "id")
    ids = F.col("ids")
    if pad_to is not None:
        ids = F.concat(ids, F.array_repeat(F.lit(0), F.greatest(F.lit(pad_to) - F.size("ids"), F.lit(0))))
    return out.select("text_id", ids.alias("ids"), F.size("tokens").cast("int").alias("length"))


def split_column(key: str, seed: int = SPLIT_SEED, train: float = SPLIT_SHARES[0], valid: float = SPLIT_SHARES[1]):
    """``train``/``valid``/``test`` from a seeded hash of ``key``."""
    u = seeded_unit(seed, key)
    return F.when(u < train, "train").when(u < train + valid, "valid").otherwise("test")


def split_corpus(labelled: DataFrame, seed: int = SPLIT_SEED, train: float = SPLIT_SHARES[0], valid: float = SPLIT_SHARES[1]) -> DataFrame:
    """Train/validation/test assignment that depends only on seed and id."""
    return labelled.select("text_id", split_column("text_id", seed, train, valid).alias("split"))


def label_indexer(input_col: str = "label", output_col: str = "label_index") -> StringIndexer:
    """Dense class ids from 0 in ascending label order."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType="alphabetAsc", handleInvalid="error")


def encode_labels(labelled: DataFrame) -> DataFrame:
    """Rows with a label and its dense class id (ascending label order)."""
    rows = labelled.where(F.col("label").isNotNull()).select("text_id", "label")
    model = label_indexer().fit(rows)
    return model.transform(rows).select("text_id", "label", F.col("label_index").cast("int"))


def context_windows(corpus: DataFrame, w: int = CONTEXT_WIDTH) -> DataFrame:
    """Each token with ``w`` neighbours on each side, for word-vector training.

    Texts with fewer than ``2w + 1`` tokens give no rows.
    """
    n = F.size("tokens")
    long_enough = corpus.where(n >= 2 * w + 1)
    positions = long_enough.select(
        "text_id", "tokens", F.explode_outer(F.sequence(F.lit(w), n - F.lit(w + 1))).alias("position")
    ).where(F.col("position").isNotNull())
    i = F.col("position")
    context = F.concat(F.slice("tokens", i - F.lit(w - 1), F.lit(w)), F.slice("tokens", i + F.lit(2), F.lit(w)))
    return positions.select(
        "text_id", i.cast("int").alias("position"), context.alias("context"),
        F.element_at("tokens", i + F.lit(1)).alias("target"),
    )


def _explode_present(df: DataFrame, array_col: str, out: str, *keep: str) -> DataFrame:
    """One row per element of a non-empty array.

    ``explode_outer`` plus a null filter on the output keeps the optimizer
    from pushing an inferred ``size(array) > 0`` filter into the scan, which
    would evaluate the whole array expression twice per row.
    """
    return df.select(*keep, F.explode_outer(array_col).alias(out)).where(F.col(out).isNotNull())


def with_terms(df: DataFrame, tokens: str = "tokens", out: str = "terms") -> DataFrame:
    """Add the distinct unigrams and adjacent-token bigrams of ``tokens``,
    sorted ascending.

    Bigrams come from MLlib's ``NGram`` (tokens joined by one space) and
    the set is sorted natively, so no per-element lambda is evaluated.
    """
    bigrams = NGram(n=2, inputCol=tokens, outputCol="_bigrams").transform(df)
    return bigrams.withColumn(out, F.sort_array(F.array_distinct(F.concat(F.col(tokens), F.col("_bigrams"))))).drop(
        "_bigrams"
    )


def ngram_terms(corpus: DataFrame) -> DataFrame:
    """Distinct unigrams and bigrams present in each text (presence only)."""
    return with_terms(corpus).select("text_id", "terms")


def tfidf_weights(terms: DataFrame) -> DataFrame:
    """Binary term weights times smoothed IDF, L2-normalised per text.

    idf = ln((1 + N) / (1 + df)) + 1, so a term in every text weighs 1
    before normalisation.  Document frequencies are aggregated with a
    map-side combine before the join back to the texts.
    """
    n_docs = terms.select(F.count(F.lit(1)).cast("double")).scalar()
    present = _explode_present(terms, "terms", "term", "text_id")
    df_counts = present.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df_counts.select("term", (F.log((n_docs + 1) / (F.col("df") + 1)) + 1).alias("raw"))
    # Frequent terms are hot join keys.  The idf side is measured after its
    # shuffle: adaptive execution broadcasts it when it is small and splits
    # skewed partitions of the texts side when it is not.
    raw = present.join(idf, "term", "inner")
    # One text is one window partition; its terms are already in memory.
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("text_id")))
    return raw.select("text_id", "term", (F.col("raw") / norm).alias("weight"))


def _class_sizes(rows: DataFrame, label: str) -> DataFrame:
    return rows.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))


def balance_classes(labelled: DataFrame, seed: int = BALANCE_SEED, label: str = "label", key: str = "text_id") -> DataFrame:
    """Exactly ``m`` rows of every label, ``m`` being the smallest class size.

    Rows are taken in a seeded order that depends only on seed and key.
    The rank within a label comes from a distributed sort, so the largest
    class is never funnelled through one task.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    sizes = _class_sizes(rows, label)
    smallest = sizes.agg(F.min("_size")).first()[0]
    if smallest is None:
        return rows.select(key, "text", label).limit(0)
    # Only keys are sorted; the texts join the chosen ones afterwards.
    ranked = rank_within_group(
        rows.select(key, label, seeded_unit(seed, key).alias("_u")), [label], [F.col("_u"), F.col(key)], "_rank"
    )
    chosen = ranked.where(F.col("_rank") <= smallest).select(key)
    return rows.join(chosen, key, "left_semi").select(key, "text", label)


def sample_balanced_corpus(labelled: DataFrame, seed: int = BALANCE_SEED, label: str = "label", key: str = "text_id") -> DataFrame:
    """Roughly balanced corpus: each row of class c kept with probability
    m / size(c), decided by a seeded hash of its key."""
    rows = labelled.where(F.col("text").isNotNull() & F.col(label).isNotNull())
    sizes = _class_sizes(rows, label)
    smallest = sizes.select(F.min("_size")).scalar()
    fractions = sizes.select(label, (smallest / F.col("_size")).alias("_keep"))
    return rows.join(fractions, label, "inner").where(seeded_unit(seed, key) < F.col("_keep")).select(key, "text", label)


# Reference SQL (DuckDB dialect).

SQL_TOKENS = "list_filter(regexp_split_to_array(lower({t}), '[^a-z0-9_]+'), lambda x: x <> '')"

TOKENIZE_REVIEWS_SQL = f"""
SELECT review_id, {SQL_TOKENS.format(t='text')} AS tokens FROM reviews WHERE text IS NOT NULL
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH sw AS (SELECT list(word) AS words FROM stop_words)
SELECT review_id, list_filter({SQL_TOKENS.format(t='text')}, lambda x: NOT list_contains(sw.words, x)) AS filtered
FROM reviews, sw WHERE text IS NOT NULL
"""

NORMALIZED_CORPUS_SQL = f"""
WITH sw AS (SELECT list(word) AS words FROM stop_words),
     st AS (SELECT map(list(token), list(stem)) AS m FROM stem_terms)
SELECT text_id, label,
       list_transform(
         list_filter({SQL_TOKENS.format(t="replace(text, '<br /><br />', ' ')")},
                     lambda x: NOT list_contains(sw.words, x)),
         lambda x: coalesce(st.m[x], x)) AS tokens
FROM labelled_reviews, sw, st WHERE text IS NOT NULL
"""

VOCABULARY_SQL = f"""
WITH c AS ({NORMALIZED_CORPUS_SQL})
SELECT token, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, token) + 1 AS INTEGER) AS id
FROM (SELECT unnest(tokens) AS token FROM c) GROUP BY token
QUALIFY id <= 5001
"""

ENCODED_TOKENS_SQL = f"""
WITH c AS ({NORMALIZED_CORPUS_SQL}), v AS ({VOCABULARY_SQL}),
     vm AS (SELECT map(list(token), list(id)) AS m FROM v)
SELECT text_id, list_transform(tokens, lambda x: CAST(coalesce(vm.m[x], 1) AS INTEGER)) AS ids,
       CAST(len(tokens) AS INTEGER) AS length
FROM c, vm
"""

SPLIT_CORPUS_SQL = """
SELECT text_id,
       CASE WHEN u < 0.2 THEN 'train' WHEN u < 0.6 THEN 'valid' ELSE 'test' END AS split
FROM (SELECT text_id, CAST(('0x' || substr(md5('6490-' || CAST(text_id AS VARCHAR)), 1, 8)) AS BIGINT)
                      / 4294967296.0 AS u FROM labelled_reviews)
"""

ENCODED_LABELS_SQL = """
SELECT text_id, label, CAST(dense_rank() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
FROM labelled_reviews WHERE label IS NOT NULL
"""

CONTEXT_WINDOWS_SQL = f"""
WITH c AS ({NORMALIZED_CORPUS_SQL})
SELECT text_id, CAST(i AS INTEGER) AS position,
       tokens[i - 2 : i] || tokens[i + 2 : i + 4] AS context, tokens[i + 1] AS target
FROM (SELECT text_id, tokens, unnest(range(3, len(tokens) - 3)) AS i FROM c WHERE len(tokens) >= 7)
"""

NGRAM_TERMS_SQL = f"""
WITH c AS ({NORMALIZED_CORPUS_SQL})
SELECT text_id,
       list_sort(list_distinct(tokens || list_transform(range(1, len(tokens)),
                                                        lambda i: tokens[i] || ' ' || tokens[i + 1]))) AS terms
FROM c
"""

TFIDF_WEIGHTS_SQL = f"""
WITH t AS ({NGRAM_TERMS_SQL}),
     n AS (SELECT count(*) AS n FROM t),
     p AS (SELECT text_id, unnest(terms) AS term FROM t),
     d AS (SELECT term, count(*) AS df FROM p GROUP BY term),
     r AS (SELECT p.text_id, p.term, ln((1 + n.n) / (1 + d.df)) + 1 AS raw FROM p JOIN d USING (term), n)
SELECT text_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY text_id)) AS weight FROM r
"""
