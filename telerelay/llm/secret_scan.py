"""Credentials in texts: known forms, and strings that pass for random.

Everything is a Spark SQL expression over the text column.

Known forms are found by pattern.  Other keys and tokens are told by their
randomness.  For each long run of encoding characters the smallest fitting
encoding is inferred, and its characters are read as numbers.  Three tests ask
whether those could be random: chi-squared uniformity over the alphabet, the
number of runs above and below the middle, and serial correlation.  Fisher's
method joins them into one p-value.

Ordinary text fails these tests, and the longer it is the more clearly.  So
p-values are judged within bands of length: the Benjamini-Hochberg procedure
over the candidates of a band decides which are *not* random while controlling
the share of real secrets among those.  What remains is reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{24,}"
# Base64 has '+' and '/', base64url '-' and '_'.  A '/' may also end a part of a path, so the
# parts between slashes are runs too.  No two patterns find the same run.
ENCODED_RUNS = (
    r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}",
    r"(?<![A-Za-z0-9+])(?:(?<=[_-])|(?=[A-Za-z0-9]*+[+_-]))[A-Za-z0-9+]{24,}",
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+]*+/)[A-Za-z0-9+/]{24,}",
)
LEAST_VALUE = 6

# Encodings from the smallest alphabet on; a run must fit the first pattern that applies.
# Runs of letters of one case are words, not encodings.
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", UPPER + "234567"),
    (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", DIGITS + LOWER),
    (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", DIGITS + UPPER),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z_-]+$", UPPER + LOWER + DIGITS + "-_"),
)
CELLS = 5  # an even number of degrees of freedom has a p-value in closed form
LENGTH_BANDS = (24, 32, 48, 80, 160)
BINS_PER_DECADE = 100  # of p-values, which lie between 1e-36 and 1
FALSE_DISCOVERIES = 0.05
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,found:string>>"
STRETCH = 256  # characters of the pieces from which a redacted text is put together


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, start: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each of the integers ``values`` with all before it, in a time that grows like a sort's.

    Each pass joins every value with what lies twice as far back as in the last one.
    """
    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    back = lambda so_far, step: F.concat(F.array_repeat(F.lit(start), F.pow(F.lit(2), step).cast("int")), so_far)
    return F.aggregate(
        F.sequence(F.lit(0), passes), values,
        lambda so_far, step: F.zip_with(so_far, F.slice(back(so_far, step), 1, F.size(so_far)), join),
    )


def running_end(spans: Column) -> Column:
    """The largest end of each of ``spans`` and those before it."""
    return running(F.transform(spans, lambda s: s["end"]), 0, lambda a, b: F.greatest(a, b))


def pattern_spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """Leftmost matches of ``pattern`` as an array of (start, rank, kind, end, found).

    Positions count code points; ``found`` is the text of ``value_group``.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def located(found: Column) -> Column:
        lengths = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)), lambda match, gap: F.length(match) + F.length(gap))
        ends = _bind(lengths, lambda n: running(n, 0, lambda a, b: a + b))
        values = found if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
        return F.transform(F.arrays_zip(found.alias("whole"), values.alias("value"), ends.alias("end")), lambda m: F.struct(
            (m["end"] - F.length(m["whole"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
            m["end"].alias("end"), m["value"].alias("found"),
        ))

    return _bind(matches, lambda found: F.when(F.size(found) > 0, located(found)).otherwise(F.array().cast(SPANS)))


def known_spans(text: Column) -> Column:
    """Spans of assignments, access keys and long hexadecimal strings."""
    assigned = F.filter(pattern_spans(text, ASSIGNMENT, "assign", 2), lambda s: F.length(s["found"]) >= LEAST_VALUE)
    return F.concat(assigned, pattern_spans(text, ACCESS_KEY, "access"), pattern_spans(text, HEX_RUN, "hex"))


def _two_sided(z: Column) -> Column:
    """P-value of a standard normal deviate, by a logistic approximation within 0.0002."""
    size = F.least(F.abs(z), F.lit(8.0))
    return 2 / (1 + F.exp(1.5976 * size + 0.07056 * size * size * size))


def _even_chi_squared(statistic: Column, degrees: int) -> Column:
    half, term, total = statistic / 2, F.lit(1.0), F.lit(1.0)
    for i in range(1, degrees // 2):
        term = term * half / i
        total = total + term
    return F.exp(-half) * total


def randomness(run: Column) -> Column:
    """P-value for ``run`` being random in its encoding; null if it fits none."""
    alphabet = F.coalesce(*[F.when(run.rlike(pattern), F.lit(letters)) for pattern, letters in ENCODINGS])
    numbers = lambda letters: F.transform(F.split(run, ""), lambda c: (F.instr(letters, c) - 0.5) / F.length(letters))

    def tests(x: Column, size: Column) -> Column:
        n = F.size(x).cast("double")
        bound = lambda k: F.ceil(size * k / CELLS - 0.5)  # cells hold unequal numbers of letters
        in_cell = lambda k: F.size(F.filter(x, lambda v: F.floor(v * CELLS) == k))
        cells = [(in_cell(k), (bound(k + 1) - bound(k)) / size) for k in range(CELLS)]
        uniform = sum(((count - n * share) * (count - n * share) / (n * share) for count, share in cells), F.lit(0.0))
        pairs = F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        return F.struct(n.alias("n"), uniform.alias("uniform"), pairs.alias("pairs"), F.size(F.filter(x, lambda v: v > 0.5)).cast("double").alias("high"))

    def joined(t: Column) -> Column:
        n, high, low = t["n"], t["high"], t["n"] - t["high"]
        runs = 1 + F.size(F.filter(t["pairs"], lambda p: (p["a"] > 0.5) != (p["b"] > 0.5)))
        expected = 2 * high * low / n + 1
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        # Numbers spread evenly over 0 to 1 have the variance 1/12.
        together = F.aggregate(t["pairs"], F.lit(0.0), lambda s, p: s + (p["a"] - 0.5) * (p["b"] - 0.5))
        values = (_even_chi_squared(t["uniform"], CELLS - 1), _two_sided((runs - expected) / spread), _two_sided(together * 12 / F.sqrt(n - 1)))
        logs = sum((F.log(F.greatest(p, F.lit(1e-12))) for p in values), F.lit(0.0))
        return _even_chi_squared(-2 * logs, 2 * len(values))

    return _bind(alphabet, lambda a: F.when(
        a.isNotNull(), _bind(_bind(numbers(a), lambda x: tests(x, F.length(a))), joined)
    ))


def random_candidates(text: Column, known: Column) -> Column:
    """Long encoded runs of a text, each with its p-value for being random.

    Runs may overlap each other, but none overlaps a span of ``known``.
    """
    spans = F.concat(*[pattern_spans(text, pattern, "random") for pattern in ENCODED_RUNS])
    apart = _bind(spans, lambda found: F.when((F.size(found) > 0) & (F.size(known) > 0), _clear_of(found, known)).otherwise(found))
    judged = F.transform(apart, lambda s: F.struct(s.alias("span"), randomness(s["found"]).alias("p")))
    return F.filter(judged, lambda c: c["p"].isNotNull())


def _clear_of(spans: Column, known: Column) -> Column:
    """``spans`` that overlap none of ``known``."""
    # In order of starts of known spans and ends of others, the known ones before an end are those that start before it.
    event = lambda at, known_end, span: F.struct(at.alias("at"), (known_end > 0).alias("is_known"), known_end.alias("end"), span.alias("span"))
    no_span = F.lit(None).cast(SPANS[len("array<") : -1])
    events = F.array_sort(F.concat(
        F.transform(known, lambda k: event(k["start"], k["end"], no_span)), F.transform(spans, lambda s: event(s["end"], F.lit(0), s))
    ))
    reached = _bind(events, lambda e: F.zip_with(e, running_end(e), lambda at, end: F.struct(at["span"].alias("span"), end.alias("end"))))
    return F.transform(F.filter(reached, lambda r: r["span"]["start"] >= r["end"]), lambda r: r["span"])


def _outermost(spans: Column) -> Column:
    """``spans`` without those that lie within another."""
    longest_first = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["end"].alias("end"), s.alias("span"))))
    reached = _bind(longest_first, lambda found: F.zip_with(
        found, F.slice(F.concat(F.array(F.lit(0)), running_end(found)), 1, F.size(found)), lambda s, before: F.struct(s["span"].alias("span"), before.alias("before"))
    ))
    return F.transform(F.filter(reached, lambda r: r["span"]["end"] > r["before"]), lambda r: r["span"])


def _band(length: Column) -> Column:
    return sum(((length >= least).cast("int") for least in LENGTH_BANDS[1:]), F.lit(0))


def rejection_limits(docs: DataFrame, text: str) -> list[float]:
    """For each length band, the p-value up to which a candidate counts as not random.

    Benjamini-Hochberg over all candidates of the table, from counts of p-values
    in bins of equal ratio, so that it is as exact for the smallest ones: the
    limit is that of the single p-values to within one bin.  A few thousand
    numbers per band reach the driver at most.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    counts = (
        docs.select(F.explode(_bind(known_spans(whole), lambda known: random_candidates(whole, known))).alias("c"))
        .groupBy(_band(F.length("c.span.found")).alias("band"), F.ceil(F.log10("c.p") * BINS_PER_DECADE).cast("int").alias("bin"))
        .agg(F.count("*").alias("n"), F.max("c.p").alias("largest"))
        .collect()
    )
    limits = [0.0] * len(LENGTH_BANDS)
    for band in range(len(LENGTH_BANDS)):
        bins = sorted((row["largest"], row["n"]) for row in counts if row["band"] == band)
        total, below = sum(n for _, n in bins), 0
        for largest, n in bins:
            below += n
            if largest <= FALSE_DISCOVERIES * below / total:
                limits[band] = largest
    return limits


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add ``into``: the secrets of each whole text, as (start, rank, kind, end) by start, then kind.

    Positions count code points, ends are exclusive.  Strings found by their
    randomness are left out where they overlap a known form or lie within a
    longer one.  A null text has no secrets.  A column named ``into`` is replaced.
    """
    limits = F.array(*[F.lit(limit) for limit in rejection_limits(docs, text)])
    whole = F.coalesce(F.col(text), F.lit(""))

    def merged(known: Column) -> Column:
        random = F.filter(
            random_candidates(whole, known),
            lambda c: c["p"] > F.get(limits, _band(F.length(c["span"]["found"]))),
        )
        return F.array_sort(F.concat(known, _outermost(F.transform(random, lambda c: c["span"]))))

    spans = _bind(known_spans(whole), merged)
    return docs.withColumn(into, F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["kind"], s["end"])))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; overlapping ones become one mark.

    ``secrets`` is sorted by start, as :func:`scan_secrets` gives it.
    """

    def between(pieces: Column, start: Column, end: Column) -> Column:
        first, last = (start / STRETCH).cast("int"), (end / STRETCH).cast("int")
        rest = lambda i, a, n: F.coalesce(F.substring(F.get(pieces, i), a + 1, n), F.lit(""))
        inner = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        return F.when(first == last, rest(first, start % STRETCH, end - start)).otherwise(
            F.concat(rest(first, start % STRETCH, F.lit(STRETCH)), inner, rest(last, F.lit(0), end % STRETCH))
        )

    def cut(parts: Column) -> Column:
        pieces, ends = parts["pieces"], parts["ends"]
        kept = F.zip_with(secrets, F.slice(ends, 1, F.size(secrets)), lambda s, before: F.when(
            s["start"] >= before, F.concat(between(pieces, before, s["start"]), F.lit(mark))
        ).otherwise(F.lit("")))
        return F.concat(F.array_join(kept, ""), between(pieces, F.element_at(ends, -1), F.length(text)))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))
    parts = F.struct(pieces.alias("pieces"), F.concat(F.array(F.lit(0)), running_end(secrets)).alias("ends"))
    return F.when(F.size(secrets) > 0, _bind(parts, cut)).otherwise(text)
