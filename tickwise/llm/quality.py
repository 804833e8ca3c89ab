"""Document quality rules with a verdict for each host, in built-in Spark functions only.

A host whose documents nearly all fail is a poor source even where a page passes by luck.  A host with few documents
says little, so its failure rate is drawn towards the rate of all hosts by a beta prior fitted to the hosts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Up to this many rejected hosts are sent to every task; more are joined by a shuffle.
BROADCAST_HOSTS = 100_000
# A host is rejected once its drawn-in failure rate exceeds this.
MOST_HOST_FAILURES = 0.9


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` and its inner functions read it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def _windows(words: Column) -> Column:
    """A 64-bit hash of each three-word window."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _seen_before(windows: Column) -> Column:
    """How many windows equal an earlier one."""
    return F.size(windows) - F.size(F.array_distinct(windows))


def _words_in_repeated(windows: Column) -> Column:
    """How many words the windows cover that occur twice or more; sorting brings equal ones together."""
    placed = F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at")))
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    twice = let(F.sort_array(placed), lambda s: F.filter(s, lambda w, i: same(w, F.get(s, i - 1)) | same(w, F.get(s, i + 1))))
    return let(
        F.transform(twice, lambda w: w["at"]),
        lambda at: F.size(F.array_distinct(F.concat(at, F.transform(at, lambda i: i + 1), F.transform(at, lambda i: i + 2)))),
    )


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more in the same text."""
    return let(_windows(words), lambda w: F.when(_seen_before(w) == 0, 0).otherwise(_words_in_repeated(w)))


def _fails(n_words: Column, n_repeated: Column) -> Column:
    return (n_words < LEAST_WORDS) | (100 * n_repeated > MOST_REPEATED_PERCENT * n_words)


def fails_alone(text: Column) -> Column:
    """Whether a text fails by itself: under 50 words, or over half of them in repeated windows.  A null text fails.

    At least half of the windows that occur twice or more equal an earlier one, and each covers three words.  So words are
    only counted where six times the windows seen before could be too many.
    """
    n = lambda words: F.size(words).cast("long")
    repeats = lambda words: let(_windows(words), lambda w: F.when(
        _fails(n(words), 6 * _seen_before(w).cast("long")), _fails(n(words), _words_in_repeated(w).cast("long"))
    ).otherwise(False))
    return let(words_of(text), lambda words: (n(words) < LEAST_WORDS) | repeats(words))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """Each document's measures and base verdict; a null text has no words, symbols or lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    measured = docs.select(
        docs[id_column].alias("doc_id"), docs[host_column].alias("host"), docs[text_column].alias("text")
    ).select(
        "doc_id", "host", by_words.alias("m"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return measured.select(
        "doc_id", "host", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
        _fails(F.col("m.n_words"), F.col("m.n_repeat_words")).alias("base_failed"),
    )


def beta_prior(documents: float, failures: float, hosts: float, rate_squares: float, size_squares: float) -> tuple[float, float]:
    """The beta prior whose mean and spread match the hosts' failure rates, by moments weighted by host size.

    ``rate_squares`` sums failures**2 / documents over the hosts, ``size_squares`` sums documents**2.  Where the rates
    differ no more than chance explains, the prior is so strong that all hosts share one rate.
    """
    mean = failures / documents
    chance = mean * (1 - mean)
    freedom = documents - size_squares / documents - (hosts - 1)
    if chance == 0 or freedom <= 0:
        return mean, 1 - mean
    likeness = (rate_squares - failures * mean - chance * (hosts - 1)) / (chance * freedom)
    likeness = min(max(likeness, 1e-6), 1 - 1e-6)
    strength = (1 - likeness) / likeness
    return mean * strength, (1 - mean) * strength


def host_verdicts(measured: DataFrame, most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """``host, host_failure_rate, host_rejected`` for every named host; only five sums over the hosts reach the driver."""
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").cast("double").alias("n"), F.sum(F.col("base_failed").cast("double")).alias("failed")
    )
    documents, *rest = hosts.agg(
        F.sum("n"), F.sum("failed"), F.count("*").cast("double"), F.sum(F.col("failed") * F.col("failed") / F.col("n")), F.sum(F.col("n") * F.col("n"))
    ).first()
    failed, passed = beta_prior(documents, *rest) if documents else (0.0, 1.0)
    rate = (F.col("failed") + failed) / (F.col("n") + (failed + passed))
    return hosts.select("host", rate.alias("host_failure_rate"), (rate > most_failures).alias("host_rejected"))


def _rejected_hosts(measured: DataFrame, most_failures: float) -> DataFrame:
    rejected = host_verdicts(measured, most_failures).where("host_rejected").select(F.col("host").alias("rejected_host")).checkpoint()
    return F.broadcast(rejected) if rejected.count() <= BROADCAST_HOSTS else rejected


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", most_failures: float = MOST_HOST_FAILURES
) -> DataFrame:
    """Each document's measures, its own verdict (``base_failed``) and the final one (``kept``).

    A document is kept if it passes by itself and its host is not rejected.  One without a host is judged by itself
    alone.  One row per input row, repeated rows included; an empty table gives an empty result.  Texts are read once:
    the narrow measures are checkpointed in the session's checkpoint folder.
    """
    measured = measure(docs, id_column, text_column, host_column).checkpoint()
    return measured.join(_rejected_hosts(measured, most_failures), F.col("host") == F.col("rejected_host"), "left").select(
        *[c for c in measured.columns if c != "host"],
        (~F.col("base_failed") & F.col("rejected_host").isNull()).alias("kept"), "host",
    )


def keep_good_documents(
    docs: DataFrame, text_column: str = "text", host_column: str = "source", most_failures: float = MOST_HOST_FAILURES
) -> DataFrame:
    """The rows, with all their columns, that ``judge_documents`` keeps.

    Each text is judged once.  The rows that pass by themselves wait in the session's checkpoint folder until the rejected
    hosts are known; texts are never shuffled.
    """
    # The row travels as one struct, so that no column of it can clash with the others.
    judged = docs.select(F.struct("*").alias("row"), docs[host_column].alias("host"), fails_alone(docs[text_column]).alias("base_failed"))
    judged = judged.select("host", "base_failed", F.when(~F.col("base_failed"), F.col("row")).alias("row")).checkpoint()
    rejected = _rejected_hosts(judged.select("host", "base_failed"), most_failures)
    return judged.where(~F.col("base_failed")).join(rejected, F.col("host") == F.col("rejected_host"), "left_anti").select("row.*")
