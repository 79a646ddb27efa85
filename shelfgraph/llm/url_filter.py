"""URL filtering by allow and block rules on host and path, and by banned words in the host.

Each URL is expanded into the few candidate keys that a matching rule could have. These are looked up in a
memory-mapped digest index (:mod:`shelfgraph.llm.digest_index`), so the cost per URL is logarithmic in
the number of rules, and the pages are not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.corpus import ascii_lower
from shelfgraph.llm.digest_index import DigestIndex, estimate_index_bytes
from shelfgraph.plans.joins import join_lookup
from shelfgraph.plans.scratch import materialize

RULES_SCHEMA = "verdict string, host string, path string"
MAX_INDEX_BYTES = 4 * 2**30

# Hostname words that indicate advertising, adult, gambling, pharmacy and piracy spam.
BANNED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "casinos",
    "escort",
    "escorts",
    "gambling",
    "jackpot",
    "malware",
    "phishing",
    "pills",
    "poker",
    "porn",
    "porno",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

# Banned words share the index with the rules. No host contains this character, so keys cannot collide.
_WORD_PREFIX = "#"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def _build_rule_entries(rules: DataFrame, banned_words: Sequence[str]) -> DataFrame:
    """Return ``key, value`` per distinct rule or banned word, plus ``labels`` and ``path_chars`` for rules."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin("allow", "block")
        & host.rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/|\z)")
    )
    valid_rules = rules.filter(is_valid).select(
        F.concat(host, path).alias("key"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_chars"),
        "verdict",
    )
    keys = F.array(*(F.lit(_WORD_PREFIX + word) for word in banned_words)).cast(
        "array<string>"
    )
    words = rules.sparkSession.range(1).select(
        F.explode(keys).alias("key"), F.lit("block").alias("verdict")
    )
    entries = valid_rules.unionByName(words, allowMissingColumns=True)
    return entries.groupBy("key", "labels", "path_chars").agg(
        F.max("verdict").alias("value")
    )


def _candidate_keys(entries: DataFrame) -> Column:
    """Build the lookup keys for ``host`` and ``path`` in precedence order: longest rule first, then words."""
    # Only try the host label counts and path lengths that occur in the rules.
    label_counts, path_lengths = (
        f"cast(array({', '.join(map(str, sorted(values)))}) as array<int>)"
        for values in entries.agg(
            F.collect_set("labels"), F.collect_set("path_chars")
        ).first()
    )
    hosts = f"array_distinct(transform({label_counts}, n -> substring_index(host, '.', -n)))"
    paths = (
        f"transform(filter({path_lengths}, n -> n <= length(path)), n -> left(path, n))"
    )
    sort_key = (
        "named_struct('chars', length(h || p), 'host_chars', length(h), 'key', h || p)"
    )
    rule_keys = f"sort_array(flatten(transform({hosts}, h -> transform({paths}, p -> {sort_key}))), false).key"
    return F.expr(
        f"{rule_keys} || transform(split(host, '[^a-z]+'), word -> '{_WORD_PREFIX}' || word)"
    )


def _best_match_by_index(urls: DataFrame, entries: DataFrame) -> DataFrame:
    candidates = urls.withColumn("key", _candidate_keys(entries))
    with_values = candidates.withColumn(
        "value", DigestIndex(entries).lookup(F.col("key"))
    )
    matches = F.filter(
        F.arrays_zip("key", "value"), lambda entry: entry.value.isNotNull()
    )
    return with_values.withColumn("best", F.get(matches, 0))


def _best_match_by_join(urls: DataFrame, entries: DataFrame) -> DataFrame:
    unique_urls = urls.select("host", "path").distinct()
    candidates = materialize(
        unique_urls.select(
            "*", F.posexplode(_candidate_keys(entries)).alias("place", "key")
        )
    )
    matches_by_url = join_lookup(candidates, entries, "key").groupBy("host", "path")
    best_matches = matches_by_url.agg(
        F.min_by(F.struct("key", "value"), "place").alias("best")
    )
    return join_lookup(urls, best_matches, ["host", "path"], "left")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    banned_words: Sequence[str] = BANNED_HOST_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Classify each page by its ``url``, adding ``host, path, rule, verdict, banned_word``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path runs from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A ``verdict, host, path`` rule matches its host and all subdomains when its path is a prefix of the
    URL's path. An empty or null path matches every path, as in a domain blocklist. The longest rule takes
    precedence, with ties broken by the longer host and then by block over allow. Rules are ignored if
    they have no valid host, a verdict other than allow or block, or a non-empty path without a leading
    ``/``. If no rule matches, ``rule`` is null and the URL is allowed unless an alphabetic token in its
    host is in ``banned_words``.

    Every row, including duplicates, is classified by its full URL. Empty input gives empty output, and
    existing columns with the output names are replaced. If the index would exceed ``max_index_bytes``,
    the rules are joined instead of being shipped to every executor, with the same result.
    """
    entries = materialize(_build_rule_entries(rules, banned_words))
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    is_word_match = F.col("best.key").startswith(_WORD_PREFIX)
    output_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.when(~is_word_match, F.col("best.key")),
        "verdict": F.coalesce("best.value", F.lit("allow")),
        "banned_word": F.when(is_word_match, F.substr("best.key", F.lit(2))),
    }
    urls = pages.drop(*output_cols).select(
        F.struct("*").alias("row"), ascii_lower(host).alias("host"), path.alias("path")
    )
    match_urls = (
        _best_match_by_index
        if estimate_index_bytes(entries) <= max_index_bytes
        else _best_match_by_join
    )
    return match_urls(urls, entries).select(
        "row.*", *(column.alias(name) for name, column in output_cols.items())
    )
