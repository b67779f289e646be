"""Secrets in texts: known forms, and long strings too random to be words.

Three patterns find assignments, access keys and hexadecimal keys.  Beyond
them, every long run of key characters is a candidate.  A window slides along
it while the counts of its characters are kept up to date, and the highest
Shannon entropy of any window decides, with a limit for each character class.
Names made of words (paths, titles, packages, identifiers) and UUIDs are no
secrets, and neither is a run without any digit.  A placeholder only clears what
stands near it, so a long key is found whatever it happens to contain.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans at one place are listed, with their patterns.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "entropy": r"[A-Za-z0-9+/_=-]{20,}",
}
LEAST_ASSIGNED = 12
WINDOW = 20
#: Bits for each character that a window must reach, by the candidate's characters.
HEX_BITS, MIXED_BITS = 3.0, 3.6
#: UUIDs, placeholders with what belongs to them, and repeats; the pieces between are judged.
CLEARED = (r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Fa-f])|"
           r".{0,40}(?i:example|sample|dummy|placeholder|changeme|your|xxxx|12345678).{0,40}|"
           r"(.)\1{5,}")
#: Parts of a name: a number, or words in lower, upper or camel case that numbers may follow.
WORD = (r"^(?:[0-9]{1,8}|(?:[a-z]++[0-9]{0,4}+)?(?:[A-Z]++[a-z]{2,}+[0-9]{0,4}+){0,9}"
        r"(?:[A-Z]++[0-9]{0,4}+)?)$")
_SPANS = "array<struct<start: int, rank: int, kind: string, stop: int, found: string>>"


def _spans(kind: str) -> str:
    """SQL for all matches of a kind with their places in characters."""
    pattern = "r'" + PATTERNS[kind].replace("'", r"\x27") + "'"
    found = f"regexp_extract_all(text, {pattern}, 0)"
    rank = list(PATTERNS).index(kind)
    return f"""case when text rlike {pattern} then aggregate(
        filter(zip_with(split(text, {pattern}, -1), {found},
                        (b, f) -> named_struct('before', b, 'found', f)),
               p -> p.found is not null),
        named_struct('at', 0, 'spans', cast(array() as {_SPANS})),
        (a, p) -> named_struct(
            'at', a.at + length(p.before) + length(p.found),
            'spans', concat(a.spans, array(named_struct(
                'start', a.at + length(p.before), 'rank', {rank}, 'kind', '{kind}',
                'stop', a.at + length(p.before) + length(p.found), 'found', p.found)))),
        a -> a.spans) else cast(array() as {_SPANS}) end"""


def highest_entropy(candidate: str) -> str:
    """SQL for the highest entropy of a window over ``candidate``, in bits.

    ``total`` is the sum of c * log2(c) over the counts c in the window; a
    character that enters or leaves changes one count and one term.
    """
    term = lambda count: f"if({count} > 1, ({count}) * log2({count}), 0D)"
    new, old = "a.counts[s.new - 1]", "a.counts[s.old - 1]"
    total = f"""a.total + if(s.new = s.old, 0D, {term(new + ' + 1')} - {term(new)}
        + if(s.old = 0, 0D, {term(old + ' - 1')} - {term(old)}))"""
    step = f"""named_struct(
        'counts', transform(a.counts, (c, k) -> c + if(k + 1 = s.new, 1, 0) - if(k + 1 = s.old, 1, 0)),
        'total', {total}, 'seen', a.seen + 1,
        'least', if(a.seen + 1 < {WINDOW}, a.least, least(a.least, {total})))"""
    characters = f"transform(sequence(1, length({candidate})), i -> substring({candidate}, i, 1))"
    return f"""aggregate(
        transform(array({characters}), chars -> transform(array(array_distinct(chars)), kinds ->
            transform(chars, (c, i) -> named_struct(
                'new', cast(array_position(kinds, c) as int),
                'old', if(i < {WINDOW}, 0, cast(array_position(kinds, chars[i - {WINDOW}]) as int))
            )))[0])[0],
        named_struct('counts', array_repeat(0, 66), 'total', 0D, 'seen', 0, 'least', 1e9D),
        (a, s) -> {step},
        a -> log2({WINDOW}) - a.least / {WINDOW})"""


def is_name(candidate: str) -> str:
    """SQL for whether ``candidate`` consists mostly of words, however they are joined.

    What is left without the words must be too short for a window.
    """
    rest = f"""length(array_join(filter(split({candidate}, '[^A-Za-z0-9]+'),
                                     w -> not w rlike r'{WORD}'), ''))"""
    return f"({rest} < {WINDOW} and 3 * {rest} < length({candidate}))"


def _with_spans(texts: DataFrame) -> DataFrame:
    """Add ``spans`` to rows whose ``text`` is not null."""
    spans = texts.select("*", *(F.expr(_spans(kind)).alias(f"_{kind}") for kind in PATTERNS))
    value = "regexp_extract(s.found, r'" + PATTERNS["assign"].replace("'", r"\x27") + "', 1)"
    known = spans.withColumn("_known", F.expr(
        f"concat(filter(_assign, s -> length({value}) >= {LEAST_ASSIGNED}), _access, _hex)"))
    limit = f"if(s.found rlike '^([0-9a-f]+|[0-9A-F]+)$', {HEX_BITS}, {MIXED_BITS})"
    return known.select(*texts.columns, F.expr(f"""array_sort(concat(_known, filter(_entropy, s ->
        not exists(_known, k -> k.start < s.stop and s.start < k.stop)
        and not {is_name('s.found')}
        and exists(split(s.found, r'{CLEARED}'), piece -> length(piece) >= {WINDOW}
            and piece rlike '[0-9]' and piece rlike '[A-Za-z]'
            and {highest_entropy('piece')} >= {limit}))))""").alias("spans"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets in ``text`` for each input row.

    A span has ``kind``, ``start`` and ``stop`` (in characters, end exclusive)
    and the text ``found``; spans are sorted by start, then kind.  Entropy spans
    are only reported where no known form lies.  A null or empty text has none.
    """
    return _with_spans(documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))).select("doc_id", "spans")


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by its kind in brackets.

    Where spans overlap, the text up to the furthest end goes, under the first
    kind.  All columns and null texts stay as they are.
    """
    row = F.struct(*documents.columns).alias("row")
    found = _with_spans(documents.select(row, F.coalesce("text", F.lit("")).alias("text")))
    text = F.expr("""aggregate(spans, named_struct('at', 0, 'out', ''),
        (a, s) -> if(s.stop <= a.at, a, named_struct('at', s.stop, 'out', concat(
            a.out, if(s.start < a.at, '', concat(substring(text, a.at + 1, s.start - a.at),
                                                 '[', s.kind, ']'))))),
        a -> concat(a.out, substring(text, a.at + 1)))""")
    clean = F.when(F.size("spans") > 0, text).otherwise(F.col("row.text"))
    return found.select(*((clean if c == "text" else F.col(f"row.`{c}`")).alias(c)
                          for c in documents.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known kind, their digest and all spans."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)")
    listed = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(F.expr(listed.format("filter(spans, s -> s.kind <> 'entropy')")), 256)
        .alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))
