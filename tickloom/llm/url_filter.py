"""URL filtering with allow and block rules, falling back to a classifier when no rule matches.

Names such as ``freecasinobets`` are segmented into words by Viterbi search under a unigram model.
Multinomial naive Bayes then scores the host and path tokens. Word counts and classifier weights are
DataFrames, so they can be of any size. Each distinct name, host and path is processed only once.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_union,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    ifnull,
    least,
    length,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    tanh,
    transform,
    translate,
    when,
)

from tickloom.llm.columns import pack_rows, unpack_rows
from tickloom.operators.joins import lookup_join
from tickloom.session import checkpoint_df

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LETTERS = 24

# Host name keywords that indicate gambling, adult, drug-selling, advertising and spam sites.
SEED_WORDS = (
    *("betting", "bets", "casino", "gambling", "jackpot", "poker", "roulette", "slots"),
    *("adult", "escort", "hentai", "nude", "porn", "xxx"),
    *("cialis", "pills", "steroids", "viagra"),
    *("ads", "adserver", "popunder"),
    *("payday", "spam", "warez"),
)

# A host name has at most 127 labels of at most 63 characters each.
_MAX_LABELS = 127
_NAME_PATTERN = r"\p{L}{1,63}"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Rules like ``("block", "example.com/en/")`` as a table of ``verdict`` and ``rule``."""
    if any(verdict not in (ALLOW, BLOCK) or "/" not in rule for verdict, rule in rules):
        raise ValueError(
            "a rule allows or blocks a host followed by a path, such as 'org/'"
        )
    rows = pa.array(rules, pa.struct({"verdict": pa.string(), "rule": pa.string()}))
    return spark.createDataFrame(pa.table(rows.flatten(), rows.type.names))


def parse_url_parts(url: Column | str) -> dict[str, Column]:
    """Extract the ``host`` (ASCII-lowercased) and ``path`` that follow the first ``://``."""
    host, path = (
        ifnull(regexp_extract(url, _HOST_AND_PATH_PATTERN, n), lit("")) for n in (1, 2)
    )
    return {"host": translate(host, _UPPER, _UPPER.lower()), "path": path}


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` in ``text``, excluding host names."""
    word_pattern = rf"(?<!\S)\p{{P}}*+(\p{{L}}{{1,{MAX_WORD_LETTERS}}}+)\p{{P}}*+(?!\S)"
    words = texts.select(
        explode(regexp_extract_all("text", lit(word_pattern))).alias("word")
    )
    return words.groupBy(lower("word").alias("word")).count()


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into its most likely sequence of ``words``.

    An out-of-vocabulary word is penalised by a factor of ten per letter, so it stays unsplit.
    """
    valid_counts = word_counts.filter("word != '' AND count > 0")
    word_counts = checkpoint_df(
        valid_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total_count = word_counts.select(F.sum("count")).first()[0] or 0
    max_length = least(lit(MAX_WORD_LETTERS), length("name") - col("start"))
    substrings = (
        names.select("name")
        .filter("name != ''")
        .distinct()
        .withColumn("start", explode(sequence(lit(0), length("name") - 1)))
        .withColumn("size", explode(sequence(lit(1), max_length)))
        .select("name", substring("name", col("start") + 1, col("size")).alias("word"))
    )
    known_words = collect_set(when(col("count").isNotNull(), struct("word", "count")))

    @arrow_udf("array<string>")
    def segment_batch(name_batch: pa.Array, counts: pa.Array) -> pa.Array:
        lookups = (
            {entry["word"]: entry["count"] for entry in entries}
            for entries in counts.to_pylist()
        )
        words = [
            _viterbi(*args, total_count)
            for args in zip(name_batch.to_pylist(), lookups)
        ]
        return pa.array(words, pa.list_(pa.string()))

    candidates = (
        substrings.join(word_counts, "word", "left")
        .groupBy("name")
        .agg(known_words.alias("known"))
    )
    return candidates.select("name", segment_batch("name", "known").alias("words"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify each ``url``, adding host, path, rule, host_words, block_score and verdict.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence,
    then the longer host, then block over allow. If no rule matches, a URL is blocked when its score
    exceeds 0.5. The classifier is trained on all input URLs. Positive (block) examples are those
    whose host contains one of the ``seed_words`` or is blocked entirely; without any, it allows
    every URL. Path-specific rules say nothing about the host name, so add no positive examples.

    A URL that is null or lacks ``://`` has an empty host and path, and is scored by the class prior
    alone. Duplicate rows each get a verdict. Null rules are ignored.
    """
    urls = pack_rows(pages, **parse_url_parts("url"))
    url_counts = urls.groupBy("host", "path").count()
    with_rules = checkpoint_df(_with_matching_rule(url_counts, rules))
    seeds = lit(list(seed_words)).cast("array<string>")
    seed_counts = pages.sparkSession.range(1).select(explode(seeds), lit(1))
    hosts = _segment_hosts(
        with_rules.select("host"),
        word_counts.select("word", "count").union(seed_counts),
    )
    segmented = checkpoint_df(lookup_join(with_rules, checkpoint_df(hosts), ["host"]))

    is_host_blocked = (col("verdict") == BLOCK) & col("rule").rlike("^[^/]*/$")
    is_positive = arrays_overlap("host_words", seeds) | ifnull(
        is_host_blocked, lit(False)
    )
    prior, weights = _fit_naive_bayes(
        segmented.withColumn("verdict", when(is_positive, BLOCK).otherwise(ALLOW))
    )
    tokens = segmented.withColumn("token", explode_outer(_url_tokens()))
    scored = (
        lookup_join(tokens, weights, ["token"], "left")
        .groupBy("host", "path", "rule", "verdict", "host_words")
        .agg((prior + ifnull(F.sum("weight"), lit(0))).alias("log_odds"))
    )
    return unpack_rows(
        urls.join(checkpoint_df(scored), ["host", "path"]),
        **{name: col(name) for name in ("host", "path", "rule", "host_words")},
        block_score=(1 + tanh(col("log_odds") / 2)) / 2,
        verdict=coalesce("verdict", when(col("log_odds") > 0, BLOCK).otherwise(ALLOW)),
    )


def _with_matching_rule(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict`` by joining on each domain suffix."""
    labels = split("host", r"\.")
    depths = sequence(lit(1), least(size(labels), lit(_MAX_LABELS)))
    suffixes = transform(depths, lambda n: array_join(F.slice(labels, -n, n), "."))
    domain = substring_index("rule", "/", 1)
    rules = (
        rules.select("rule", "verdict", lower(domain).alias("domain"))
        .dropna()
        .distinct()
    )
    candidates = places.withColumn("domain", explode(suffixes))
    path_matches = col("path").startswith(substr(col("rule"), length(domain) + 1))
    precedence = struct(length("rule"), length(domain), "verdict", "rule")
    return (
        lookup_join(candidates, checkpoint_df(rules), ["domain"], "left")
        .groupBy(places.columns)
        .agg(F.max(when(path_matches, precedence)).alias("claim"))
        .select(*places.columns, "claim.rule", "claim.verdict")
    )


def _extract_names(column_name: str) -> Column:
    return regexp_extract_all(lower(column_name), lit(_NAME_PATTERN), 0)


def _segment_hosts(hosts: DataFrame, word_counts: DataFrame) -> DataFrame:
    exploded_names = posexplode_outer(_extract_names("host")).alias("place", "name")
    names = hosts.distinct().select("host", exploded_names)
    words = checkpoint_df(segment_names(names, word_counts))
    segmented = lookup_join(names, words, ["name"], "left")
    ordered_words = sort_array(collect_list(struct("place", "words")))["words"]
    return segmented.groupBy("host").agg(
        flatten(array_compact(ordered_words)).alias("host_words")
    )


def _url_tokens() -> Column:
    """Return the distinct host and path tokens, with path tokens prefixed by a slash."""
    path_words = transform(_extract_names("path"), lambda word: concat(lit("/"), word))
    return array_union("host_words", path_words)


def _fit_naive_bayes(labelled: DataFrame) -> tuple[float, DataFrame]:
    """Return the prior log odds of blocking and the additive ``weight`` of each ``token``.

    Smoothing is proportional to class size; otherwise every rare word would favour blocking.
    Weights are decimals so that their sums do not depend on row order.
    """
    class_count_exprs = [
        ifnull(F.sum(when(col("verdict") == verdict, col("count"))), lit(0)).alias(
            verdict
        )
        for verdict in (BLOCK, ALLOW)
    ]
    num_blocked, num_allowed = labelled.select(class_count_exprs).first()
    counts = (
        labelled.withColumn("token", explode(_url_tokens()))
        .groupBy("token")
        .agg(*class_count_exprs)
    )
    counts = checkpoint_df(counts)
    block_total, allow_total = (
        total or 1 for total in counts.select(F.sum(BLOCK), F.sum(ALLOW)).first()
    )
    smoothing = 1 / (block_total + allow_total)
    likelihood_ratio = (col(BLOCK) / block_total + smoothing) / (
        col(ALLOW) / allow_total + smoothing
    )
    weight = log(likelihood_ratio).cast("decimal(18, 12)")
    return math.log((num_blocked + 1) / (num_allowed + 1)), counts.select(
        "token", weight.alias("weight")
    )


def _viterbi(name: str, counts: dict[str, int], total_count: int) -> list[str]:
    def word_cost(word: str) -> float:
        return math.log10(total_count + 2) - (
            math.log10(counts[word]) if word in counts else -len(word)
        )

    best = [(0.0, [])]
    for end in range(1, len(name) + 1):
        min_cost, start = min(
            (best[pos][0] + word_cost(name[pos:end]), pos) for pos in range(end)
        )
        best.append((min_cost, [*best[start][1], name[start:end]]))
    return best[-1][1]
