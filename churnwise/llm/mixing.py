"""Mix the domains of a corpus to target weights, with soft membership.

A classifier fitted on a labelled table gives every document a posterior over
domains. Each document then gets a rate, the expected number of times it is
used, so that the expected tokens of every domain meet their target. The rates
solve a least-squares problem with non-negative rates by projected gradient:
each step needs only the domains' totals, one aggregate over all documents.

The rate of a document follows from its posterior and the list of steps, so
rates need no join back to the texts, and all work is in column expressions.
"""

from __future__ import annotations

import json
import math
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.columns import columns_of
from churnwise.session import shared_dir

#: Labelled documents of each domain that its words are counted in, about, where there are more.
MAX_LABELLED = 3_000
#: Telling words counted for each domain.
WORDS_PER_DOMAIN = 300
#: Added to each telling word's share of a domain's words, so that none rules a domain out.
LEAST_SHARE = 1e-4
#: Target weights are natural shares to this power, which lifts small domains.
FLATTENING = 0.7
#: Room above the size at which the most plentiful domain would be used exactly once.
HEADROOM = 1.05

#: What lies between words. Scripts written without blanks (from Thai to Chinese) have a word at every character.
_BETWEEN = r"[^\p{L}\p{M}]+|(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}])"


@dataclass(frozen=True)
class DomainModel:
    """Naive Bayes over counts of telling words; ``hashes`` has each word's, by which texts look it up."""

    domains: tuple[str, ...]
    words: tuple[str, ...]
    hashes: tuple[int, ...]
    log_prior: tuple[float, ...]
    log_rate: tuple[tuple[float, ...], ...]


def fit_domains(labelled: DataFrame, key_col: str = "doc_id", text_col: str = "text", domain_col: str = "lang",
                max_labelled: int = MAX_LABELLED) -> DomainModel:
    """Fit the classifier on the rows that have a domain.

    Domains and their shares come from all rows, words from about ``max_labelled`` rows of each domain,
    picked by hash of the key, or all where it has no more. For each domain the words are kept that tell
    it best from the rest. Without labelled rows the model has no domain.
    """
    rows = labelled.where(F.col(domain_col).isNotNull()).select(
        _draw(F.col(key_col)).alias("draw"), F.col(domain_col).alias("domain"), F.col(text_col).alias("text"))
    counted = rows.groupBy("domain").agg(F.count("*").alias("size"))
    sizes = dict(counted.collect())
    domains, total = tuple(sorted(sizes)), sum(sizes.values())
    sample = rows.join(F.broadcast(counted), "domain").where(F.col("draw") * F.col("size") < max_labelled)

    counts = (sample.select("domain", F.explode(words_of(F.col("text"))).alias("word")).where("word <> ''")
              .groupBy("domain", "word").agg(F.count("*").alias("n")))
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("domain")))
    used = shares.groupBy("word").agg(F.collect_list(F.struct("domain", "share")).alias("uses"), (F.sum("share") / len(domains)).alias("average"))
    gain = F.col("use.share") * F.ln(F.col("use.share") / F.col("average"))
    best = Window.partitionBy("use.domain").orderBy(F.desc("gain"), "word")
    telling = (used.withColumn("use", F.explode("uses")).withColumn("gain", gain).withColumn("rank", F.row_number().over(best))
               .where(F.col("rank") <= WORDS_PER_DOMAIN).select("word", F.xxhash64("word").alias("hash"), "uses"))
    found = {word: (code, dict(uses)) for word, code, uses in telling.collect()}
    words = tuple(sorted(found))
    rates = [[found[w][1].get(d, 0.0) + LEAST_SHARE for w in words] for d in domains]
    return DomainModel(domains, words, tuple(found[w][0] for w in words), tuple(math.log(sizes[d] / total) for d in domains),
                       tuple(tuple(math.log(r / sum(row)) for r in row) for row in rates))


def words_of(text: Column) -> Column:
    """The lower-cased words of each text, without what stands between them; some may be empty."""
    return F.split(F.lower(text), _BETWEEN)


def domain_posteriors(df: DataFrame, model: DomainModel, text_col: str = "text", posterior_col: str = "posterior",
                      tokens_col: str = "tokens") -> DataFrame:
    """Add each text's tokens (pieces between blanks) and its posterior, an array in order of domains.

    A text without any telling word, a null one included, has the domains' shares as its posterior.
    """
    text = F.coalesce(text_col, F.lit(""))
    # A map is searched from end to end, so words are dealt over many small ones by their hashes.
    places: list[dict[str, int]] = [{} for _ in range(4 * len(model.words) + 1)]
    for number, (word, code) in enumerate(zip(model.words, model.hashes), 1):
        places[code % len(places)][word] = number
    near = _constant(places, "array<map<string, int>>")
    numbers = F.transform(words_of(text), lambda w: F.try_element_at(F.get(near, F.pmod(F.xxhash64(w), F.lit(len(places))).cast("int")), w))
    # Each domain's row begins with its prior, so telling words count from 1.
    rows = _constant([[prior, *rates] for prior, rates in zip(model.log_prior, model.log_rate)], "array<array<double>>")
    scores = _bind(F.array_compact(numbers), lambda found: F.transform(
        rows, lambda row: F.aggregate(found, F.get(row, F.lit(0)), lambda a, n: a + F.get(row, n))))
    shares = _bind(scores, lambda given: _bind(F.array_max(given), lambda most: F.transform(given, lambda s: F.exp(s - most))))
    posterior = _bind(shares, lambda given: _bind(
        F.aggregate(given, F.lit(0.0), lambda a, x: a + x), lambda total: F.transform(given, lambda s: s / total)))
    return df.select(*columns_of(df), F.size(F.split(text, " ")).cast("long").alias(tokens_col), posterior.alias(posterior_col))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _constant(value: list, kind: str) -> Column:
    """A nested value as one constant, however many parts it has."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def rate_of(posterior: Column, steps: Sequence[Sequence[float]]) -> Column:
    """The rate that projected steps lead to, from a rate of 1 for every document."""
    if not steps:
        return F.lit(1.0)
    rows = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    return F.aggregate(rows, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate + F.aggregate(
        F.zip_with(posterior, step, lambda p, s: p * s), F.lit(0.0), lambda a, x: a + x)))


def fit_steps(posteriors: DataFrame, targets: Sequence[float], tolerance: float = 1e-3, max_steps: int = 60) -> list[list[float]]:
    """Projected-gradient steps towards rates at which each domain's expected tokens meet ``targets``.

    ``posteriors`` has ``tokens`` and ``posterior`` and is read once a step. A domain's residual is
    scaled by its tokens at rate 1; as posteriors sum to one, steps of length 1 then never overshoot.
    It ends once every domain is within ``tolerance`` of its target, or after ``max_steps``, then with a
    warning that names the largest gap left. Without targets there are no steps.
    """
    if not targets:
        return []
    steps: list[list[float]] = []
    size: list[float] = []
    while True:
        used = F.col("tokens") * rate_of(F.col("posterior"), steps)
        totals = posteriors.agg(*[F.coalesce(F.sum(used * F.col("posterior")[i]), F.lit(0.0)) for i in range(len(targets))]).first()
        size = size or list(totals)
        missing = [t - x for t, x in zip(targets, totals)]
        if all(abs(m) <= tolerance * max(t, 1.0) for m, t in zip(missing, targets)):
            return steps
        if len(steps) == max_steps:
            gap = max(abs(m) / max(t, 1.0) for m, t in zip(missing, targets))
            warnings.warn(f"no rates were found that meet the targets; after {max_steps} steps a domain is still {gap:.1%} off")
            return steps
        steps.append([m / s if s > 0 else 0.0 for m, s in zip(missing, size)])


def target_totals(totals: Mapping[str, float], weights: Mapping[str, float] | None = None) -> dict[str, float]:
    """Tokens wanted of each domain, for weights that default to flattened natural shares.

    The whole is as large as it takes for no domain to shrink, so mixing repeats documents of scarce
    domains rather than dropping those of plentiful ones.
    """
    weights = weights or {d: t ** FLATTENING for d, t in totals.items()}
    wanted = {d: weights.get(d, 0.0) / sum(weights.values()) for d in totals}
    whole = HEADROOM * max((totals[d] / w for d, w in wanted.items() if w > 0), default=0.0)
    return {d: w * whole for d, w in wanted.items()}


def copies_of(key: Column, rate: Column) -> Column:
    """A whole number of uses with the rate as its mean; the key's hash decides between the two nearest."""
    return F.floor(rate + _draw(F.lit("copies"), key)).cast("int")


def _draw(*key: Column) -> Column:
    """A number from 0 to below 1 that follows from the key's hash."""
    return F.shiftrightunsigned(F.xxhash64(*[k.cast("string") for k in key]), 11) / F.lit(2.0**53)


def fit_mixture(docs: DataFrame, weights: Mapping[str, float] | None = None) -> tuple[DomainModel, list[list[float]], DataFrame]:
    """The domain model, the steps and a stored table of ``doc_id``, ``tokens`` and ``posterior``.

    A positive weight for a domain that no document is labelled with is an error, as nothing could meet it.
    """
    shared_dir(docs.sparkSession)
    model = fit_domains(docs)
    if missing := sorted(d for d, w in (weights or {}).items() if w > 0 and d not in model.domains):
        raise ValueError(f"no document is labelled with {', '.join(missing)}")
    posteriors = domain_posteriors(docs.select("doc_id", "text"), model).drop("text").checkpoint()
    sums = posteriors.agg(F.lit(0), *[F.sum(F.col("tokens") * F.col("posterior")[i]) for i in range(len(model.domains))]).first()[1:]
    targets = target_totals({d: s or 0.0 for d, s in zip(model.domains, sums)}, weights)
    return model, fit_steps(posteriors, [targets[d] for d in model.domains]), posteriors


def mix_documents(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """The documents, each repeated as often as its rate asks for; columns stay as they are."""
    model, steps, _ = fit_mixture(docs, weights)
    rated = domain_posteriors(docs, model, posterior_col="_posterior", tokens_col="_tokens")
    copies = copies_of(F.col("doc_id"), rate_of(F.col("_posterior"), steps))
    return rated.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).select(*columns_of(docs))


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that the languages' tokens meet flattened target weights.

    Returns each document's tokens, its likeliest language with the posterior of that, its rate, and
    its number of copies. Null and empty texts have no tokens and a rate of their own all the same.
    """
    model, steps, posteriors = fit_mixture(spark.read.parquet(f"{folder}/documents.parquet"))
    rate, names = rate_of(F.col("posterior"), steps), F.array(*[F.lit(d) for d in model.domains]).cast("array<string>")
    sure = F.array_max("posterior")
    return posteriors.withColumn("rate", rate).select(
        "doc_id", "tokens", F.get(names, F.array_position("posterior", sure).cast("int") - 1).alias("domain"),
        sure.alias("domain_posterior"), "rate", copies_of(F.col("doc_id"), F.col("rate")).alias("copies"))
