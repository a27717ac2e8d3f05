"""License notice detection using only built-in Spark functions.

Texts are split into sliding windows of shingles, which are joined to the template windows on their
MinHash band keys. Each candidate is verified by counting the template's shingles in the surrounding
span. Templates are broadcast; only candidate spans are shuffled, never the full texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log
from operator import mul
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clinimart.arguments import validate_range
from clinimart.llm.corpus import select_texts
from clinimart.llm.license_templates import LICENSE_TEMPLATES

# Hashes and multipliers are limited to 31 bits so that their products can't overflow.
HASH_MASK = (1 << 31) - 1
# Caps the broadcast index of template windows and bands at a few hundred megabytes.
MAX_INDEX_ROWS = 5_000_000
MARKED_PHRASE_PATTERN = r"(?s)\{\{(.*?)\}\}"

# Maps each license name to its template texts.
Notices = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class LicenseScan:
    """Scan settings. A template matches a span containing ``percent`` of its distinct shingles.

    Shingles are ``shingle_words`` lower-cased runs of letters or digits. A sliding window covers
    ``window`` shingles and advances by ``stride``. For matches spanning at most twice the template
    length, the false negative rate is below ``miss_rate``. A template may mark one phrase, at least
    a shingle long, in ``{{double braces}}``; a match must contain that phrase word for word.
    """

    percent: int = 80
    shingle_words: int = 3
    window: int = 4
    stride: int = 3
    band_rows: int = 1
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        validate_range("percent", self.percent, 1, 100)
        validate_range("shingle_words", self.shingle_words, 1)
        validate_range(
            "stride", self.stride, 1, validate_range("window", self.window, 2)
        )
        validate_range("band_rows", self.band_rows, 1)
        if not 0 < self.miss_rate < 1:
            raise ValueError(
                f"miss_rate must lie between 0 and 1, got {self.miss_rate}"
            )

    def bands(self, template_sizes: Sequence[int]) -> int:
        """Return the number of bands needed to meet ``miss_rate`` for the worst-case template.

        In the worst case, a text window shares only one shingle with a template window. At least
        one in every ``2 * window - 1`` such text windows is disjoint from the others, and each of
        those collides in a band with probability ``similarity ** band_rows``.
        """

        def required_bands(size: int) -> int:
            similarity = 1 / (self.window + min(size, self.window) - 1)
            n_trials = ceil(ceil(size * self.percent / 100) / (2 * self.window - 1))
            return ceil(
                log(self.miss_rate) / (n_trials * log(1 - similarity**self.band_rows))
            )

        return max(map(required_bands, template_sizes))


def scan_licenses(
    documents: DataFrame,
    notices: Notices = LICENSE_TEMPLATES,
    scan: LicenseScan = LicenseScan(),
) -> DataFrame:
    """Return each document's ``licenses`` and best-matching ``license`` with its ``containment``.

    Ties are broken by license name. Texts with no match, including null or empty texts, get an
    empty ``licenses`` array and a null best match. Rows that share an id are treated as one
    document; rows with a null id are dropped.
    """
    texts = select_texts(documents)
    best_match = F.min(struct((-col("containment")).alias("rank"), "license"))
    doc_licenses = (
        _match_templates(texts, notices, scan)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            best_match["license"].alias("license"),
            F.max("containment").alias("containment"),
        )
    )
    report = texts.select("doc_id").join(doc_licenses, "doc_id", "left")
    return report.withColumn(
        "licenses", coalesce("licenses", array().cast("array<string>"))
    )


def _match_templates(
    texts: DataFrame, notices: Notices, scan: LicenseScan
) -> DataFrame:
    templates = _with_shingles(_template_table(texts.sparkSession, notices), scan)
    sizes = [
        size
        for (size,) in templates.select(F.size(array_distinct("shingles"))).collect()
    ]
    if not sizes or not min(sizes):
        raise ValueError(
            f"give at least one notice, each of {scan.shingle_words} words or more"
        )
    # A long template has many windows that can collide, so it is indexed under fewer bands.
    band_counts = [scan.bands([size]) for size in sizes]
    validate_range(
        "bands times template shingles",
        sum(map(mul, band_counts, sizes)),
        1,
        MAX_INDEX_ROWS,
    )
    bands = _multipliers(scan.bands(sizes))
    template_bands = F.slice(bands, 1, lit(band_counts)[col("template")])

    max_match_length = 2 * F.size("shingles") + scan.window
    distinct_shingles = array_distinct("shingles")
    index = _band_keys(templates, scan, template_bands, 1).select(
        "key",
        "template",
        max_match_length.alias("reach"),
        lit(sizes)[col("template")].alias("size"),
    )
    hits = _band_keys(_with_shingles(texts, scan), scan, bands, scan.stride).join(
        broadcast(index.distinct()), "key"
    )
    # Bin hit offsets by the maximum match length, so that the many hits for one notice deduplicate
    # to a few candidate spans. Each span covers the hit's bin and the two adjacent bins.
    start, bin_width = col("start"), col("reach")
    span_start = greatest(start - start % bin_width - bin_width, lit(0))
    span = F.slice("shingles", span_start + 1, 3 * bin_width)
    candidates = (
        hits.filter(100 * F.size("shingles") >= scan.percent * col("size"))
        .select("doc_id", "template", span.alias("stretch"))
        .distinct()
    )

    shingle_sets = templates.select(
        "template", "license", distinct_shingles.alias("wanted"), "phrase"
    )
    shingle_sets = _with_shingles(
        shingle_sets.withColumnRenamed("phrase", "text"), scan
    )
    overlap = F.size(array_intersect("wanted", "stretch"))
    size = F.size("wanted")
    return (
        candidates.join(broadcast(shingle_sets), "template")
        .filter(100 * overlap >= scan.percent * size)
        .filter(
            _serialize_shingles("stretch").contains(_serialize_shingles("shingles"))
        )
        .select("doc_id", "license", (overlap / size).alias("containment"))
    )


def _serialize_shingles(column_name: str) -> Column:
    """Join shingle hashes into a string, so a sequence of them can be found by substring search."""
    return array_join(col(column_name).cast("array<string>"), " ")


def _template_table(spark: SparkSession, notices: Notices) -> DataFrame:
    entries = [
        struct(lit(name), lit(text))
        for name, texts in notices.items()
        for text in texts
    ]
    template_array = array(*entries).cast(
        "array<struct<license: string, text: string>>"
    )
    templates = spark.range(0, 1, 1, 1).select(
        posexplode(template_array).alias("template", "notice")
    )
    phrase = regexp_extract("notice.text", MARKED_PHRASE_PATTERN, 1)
    return templates.select("template", "notice.*", phrase.alias("phrase"))


def _with_shingles(df: DataFrame, scan: LicenseScan) -> DataFrame:
    """Replace ``text`` with the 64-bit hashes of its shingles, in order."""

    def hash_shingles(words: Column) -> Column:
        n_shingles = greatest(F.size(words) - scan.shingle_words + 1, lit(0))
        return transform(
            array_repeat(lit(0), n_shingles),
            lambda _, i: xxhash64(
                *(words[i + offset] for offset in range(scan.shingle_words))
            ),
        )

    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    # The one-element array binds the words to a lambda variable; exploding it evaluates them once.
    hashes = explode_outer(transform(array(words), hash_shingles))
    return df.withColumn("shingles", hashes).drop("text")


def _multipliers(n_bands: int) -> Column:
    """Return an odd multiplier (a hash permutation) per band; the band's rows use its powers."""
    rng = Random(0)
    return lit([rng.getrandbits(31) | 1 for _ in range(n_bands)]).cast("array<long>")


def _band_keys(
    df: DataFrame, scan: LicenseScan, bands: Column, stride: int
) -> DataFrame:
    """Return one row per window and band, with the window's ``start`` and the band's ``key``.

    Windows and bands are exploded into rows instead of nested arrays to keep the work in codegen.
    """
    last_index = F.size("shingles") - 1
    max_start = greatest(last_index - scan.window + stride, lit(0))
    starts = when(last_index >= 0, sequence(lit(0), max_start, lit(stride)))
    positions = [
        least(col("start") + offset, last_index) for offset in range(scan.window)
    ]
    hash_columns = {
        f"member_{offset}": col("shingles")[position].bitwiseAND(HASH_MASK)
        for offset, position in enumerate(positions)
    }
    windows = df.withColumn("start", explode(starts)).withColumns(hash_columns)

    band = col("band")
    multipliers = [band]
    while len(multipliers) < scan.band_rows:
        multipliers.append((multipliers[-1] * band).bitwiseAND(HASH_MASK))
    minhashes = [
        least(
            *((col(name) * multiplier).bitwiseAND(HASH_MASK) for name in hash_columns)
        )
        for multiplier in multipliers
    ]
    key = reduce(xxhash64, minhashes[1:], shiftleft(band, 31).bitwiseOR(minhashes[0]))
    return windows.withColumn("band", explode(bands)).withColumn("key", key)
