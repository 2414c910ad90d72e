"""License scan: ordered signature rules over a document's words.

A document is first tested for a few keywords. Where one occurs, a single pattern tells whether any rule
behind it matches; only then are these rules tried one by one. Each detection is an interval of words
with the priority of its rule. A detection that lies inside one of higher priority, or inside a longer
one of its own, is suppressed, so "licensed under the gnu general public license v3" is one grant and
not also a mention. Base phrases are always reported.

Null text has no words. Rows of one (id, text) count as one document; ids may be null. Documents
without any license text get no detections.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from starfold.llm.words import SYMBOL_GAP, fold_case, running_end

# Phrases whose places are always reported, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# How a family is written, as a regular expression over words joined by single spaces.
FAMILIES = {
    "apache-2.0": r"apache(?: software)?(?: license)?(?: version)? (?:v ?)?2(?: 0)?",
    "mit": r"mit",
    "bsd-2-clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd-3-clause": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "bsd": r"bsd",
    "isc": r"isc",
    "mpl-1.1": r"(?:mozilla public license|mpl)(?: version)? (?:v ?)?1 1",
    "mpl-2.0": r"(?:mozilla public license|mpl)(?: version)? (?:v ?)?2(?: 0)?",
    "epl-1.0": r"(?:eclipse public license|epl)(?: version)? (?:v ?)?1(?: 0)?",
    "epl-2.0": r"(?:eclipse public license|epl)(?: version)? (?:v ?)?2(?: 0)?",
    "agpl-3.0": r"(?:gnu )?(?:affero general public license|agpl)(?: version)? ?v?3?(?: 0)?",
    "lgpl-2.1": r"(?:gnu )?(?:lesser general public license|lgpl)(?: version)? ?v?2 1",
    "lgpl-3.0": r"(?:gnu )?(?:lesser general public license|lgpl)(?: version)? ?v?3(?: 0)?",
    "lgpl": r"(?:gnu )?(?:lesser|library) general public license",
    "gpl-2.0": r"(?:gnu )?(?:general public license|gpl)(?: version)? ?v?2(?: 0)?",
    "gpl-3.0": r"(?:gnu )?(?:general public license|gpl)(?: version)? ?v?3(?: 0)?",
    "gpl": r"(?:gnu )?(?:general public license|gpl)",
    "cc-by-nc-sa": r"(?:creative commons attribution non ?commercial share ?alike|cc by nc sa)(?: [1-4] [05])?",
    "cc-by-nc-nd": r"(?:creative commons attribution non ?commercial no ?deriv(?:ative)?s|cc by nc nd)"
                   r"(?: [1-4] [05])?",
    "cc-by-sa": r"(?:creative commons attribution share ?alike|cc by sa)(?: [1-4] [05])?",
    "cc-by-nc": r"(?:creative commons attribution non ?commercial|cc by nc)(?: [1-4] [05])?",
    "cc-by-nd": r"(?:creative commons attribution no ?deriv(?:ative)?s|cc by nd)(?: [1-4] [05])?",
    "cc-by": r"(?:creative commons attribution|cc by)(?: [1-4] [05])?",
    "cc0": r"(?:cc0|creative commons zero)(?: 1 0)?",
    "unlicense": r"unlicense",
    "public-domain": r"public domain",
    "artistic-2.0": r"artistic license(?: version)? 2(?: 0)?",
    "boost-1.0": r"boost software license(?: version)? 1(?: 0)?",
    "zlib": r"zlib",
    "wtfpl": r"(?:wtfpl|do what the fuck you want to public license)",
    "ofl-1.1": r"(?:sil )?open font license(?: version)? 1 1",
    "odbl": r"(?:open database license|odbl)",
    "eupl": r"(?:european union public licen[cs]e|eupl)",
    "postgresql": r"postgresql licen[cs]e",
    "python-2.0": r"python software foundation licen[cs]e",
    "cddl": r"(?:common development and distribution license|cddl)",
}

# Families named without their version; every detection of a version around them suppresses theirs.
UNVERSIONED = {
    "apache": r"apache(?: software)?(?: licen[cs]e)?",
    "mpl": r"(?:mozilla public licen[cs]e|mpl)",
    "epl": r"(?:eclipse public licen[cs]e|epl)",
}

# How a license is applied: pattern around the family, keyword that must occur, priority (a higher
# one suppresses what lies inside it) and how sure the detection is.
PHRASES = (
    (r"spdx license identifier {}", "spdx", 5, 1.0),
    (r"(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?{}"
     r"(?: licen[cs]e)?", "under", 4, 0.95),
    (r"under the (?:terms|conditions) of (?:the )?{}(?: licen[cs]e)?", "under", 3, 0.9),
    (r"(?:this|the) (?:work|software|project|text|page|content) is {}(?: licensed)?", "is", 3, 0.9),
    (r"licen[cs]e {}", "licen", 2, 0.7),
    (r"licencia {}", "licencia", 2, 0.7),
    (r"{} licen[cs]ed?", "licen", 2, 0.7),
    (r"subject to (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}", "subject to", 2, 0.7),
    (r"see (?:the )?{} (?:for|file|text)", "see", 2, 0.6),
)
# Words that end and begin license names; a family joined to one is part of a choice of licenses.
LAST_WORDS = ("0", "1", "apache", "mit", "bsd", "isc", "zlib", "cc0", "unlicense", "gplv2", "gplv3", "lgplv3",
              "later", "only", "clause", "license", "licence")
FIRST_WORDS = r"(?:apache|mit|bsd|isc|zlib|cc0|unlicense|gnu|[al]?gpl(?:v[23])?|mpl|epl|mozilla|eclipse|boost)"
CHOICES = tuple(choice for word in ("or", "and") for choice in (
    ("(?:" + "|".join(f"(?<= {last} {word} )" for last in LAST_WORDS) + "){}", f" {word} ", 2, 0.7),
    (rf"{{}}(?: or later| only)?(?= {word} {FIRST_WORDS} )", f" {word} ", 2, 0.7)))
# Families whose name alone is a title, and the words that spell it out.
TITLES = (
    ("apache-2.0", "apache"), ("mpl-1.1", "mozilla public"), ("mpl-2.0", "mozilla public"),
    ("mpl-1.1", "mpl"), ("mpl-2.0", "mpl"), ("epl-1.0", "eclipse public"), ("epl-2.0", "eclipse public"),
    ("agpl-3.0", "affero general public"), ("agpl-3.0", "agpl"), ("lgpl-2.1", "lesser general public"),
    ("lgpl-2.1", "lgpl"), ("lgpl-3.0", "lesser general public"), ("lgpl-3.0", "lgpl"),
    ("gpl-2.0", "general public"), ("gpl-2.0", "gpl"), ("gpl-3.0", "general public"), ("gpl-3.0", "gpl"),
    ("cc-by-nc-sa", "creative commons"), ("cc-by-nc-sa", "cc by nc"), ("cc-by-nc-nd", "creative commons"),
    ("cc-by-nc-nd", "cc by nc"), ("cc-by-sa", "creative commons"), ("cc-by-sa", "cc by sa"),
    ("cc-by-nc", "creative commons"), ("cc-by-nc", "cc by nc"), ("cc-by-nd", "creative commons"),
    ("cc-by-nd", "cc by nd"), ("cc-by", "creative commons"), ("cc0", "cc0"),
    ("artistic-2.0", "artistic license"), ("boost-1.0", "boost software"), ("wtfpl", "public license"),
    ("ofl-1.1", "open font license"), ("odbl", "open database license"), ("eupl", "european union public"),
    ("postgresql", "postgresql licen"), ("python-2.0", "python software foundation"),
    ("cddl", "common development"),
)
# The general license's name also ends the names of its sisters.
NOT_SISTER = r"(?<!lesser )(?<!library )(?<!affero )"
PUBLISHED = r" general public license as published by the free software foundation(?: inc)? "
NOTICES = (
    (r"gnu" + PUBLISHED + r"(?:either )?version 2", "published by", "gpl-2.0", 4, 0.95),
    (r"gnu" + PUBLISHED + r"(?:either )?version 3", "published by", "gpl-3.0", 4, 0.95),
    (r"lesser" + PUBLISHED + r"(?:either )?version 2 1", "published by", "lgpl-2.1", 4, 0.95),
    (r"lesser" + PUBLISHED + r"(?:either )?version 3", "published by", "lgpl-3.0", 4, 0.95),
    (r"apache(?: software)? licen[cs]e", "apache", "apache", 1, 0.5),
    (r"mozilla public licen[cs]e", "mozilla public", "mpl", 1, 0.5),
    (r"eclipse public licen[cs]e", "eclipse public", "epl", 1, 0.5),
    (r"(?:gnu )?(?:lesser|library) general public licen[cs]e", "general public", "lgpl", 1, 0.5),
    (r"permission to use copy modify and(?: or)? distribute this software for any purpose",
     "permission", "isc", 4, 0.9),
    (r"permission is hereby granted free of charge to any person or organization", "permission",
     "boost-1.0", 5, 0.95),
    (r"this is free and unencumbered software released into the public domain", "unencumbered",
     "unlicense", 4, 0.95),
    (r"in no event will the authors be held liable for any damages", "held liable", "zlib", 4, 0.9),
    (r"copyright (?:c )?(?:19|20)[0-9]{2}", "copyright", "copyright", 2, 0.5),
    (r"permission is hereby granted free of charge to any person", "permission", "mit", 4, 0.95),
    (r"redistribution and use in source and binary forms", "redistribution", "bsd", 4, 0.95),
    (r"without warranty of any kind", "warranty", "no-warranty", 1, 0.4),
    (r"no rights reserved", "rights reserved", "cc0", 3, 0.6),
    (r"some rights reserved", "rights reserved", "some-rights", 3, 0.5),
)


@dataclass(frozen=True)
class Signature:
    """A rule: ``pattern`` is tried only on documents that hold ``keyword``."""

    keyword: str
    pattern: str
    label: str
    priority: int
    confidence: float
    base: bool = False


def _own_rules() -> list[Signature]:
    """Titles, notices and base phrases."""
    rules = [Signature(word, (NOT_SISTER if label.startswith("gpl") else "") + FAMILIES[label],
                       label, 2, 0.7) for label, word in TITLES]
    rules += [Signature(word, pattern, label, rank, sure)
              for pattern, word, label, rank, sure in NOTICES]
    return rules + [Signature(phrase, phrase, label, 0, 0.5, True)
                    for phrase, label in BASE_PHRASES.items()]


def signatures() -> list[Signature]:
    """Every rule in order of priority: each family in each phrase and choice, and the rules of their own."""
    rules = [Signature(word, phrase.format(family), label, rank, sure)
             for label, family in FAMILIES.items() for phrase, word, rank, sure in PHRASES + CHOICES]
    rules += [Signature(word, phrase.format(family), label, 1, min(sure, 0.6))
              for label, family in UNVERSIONED.items() for phrase, word, _, sure in PHRASES + CHOICES]
    return sorted(rules + _own_rules(), key=lambda r: -r.priority)


def trials() -> dict[str, str]:
    """For each keyword the pattern that matches wherever some rule behind it does."""
    anyone = "(?:" + "|".join([*FAMILIES.values(), *UNVERSIONED.values()]) + ")"
    found: dict[str, list[str]] = {}
    for phrase, word, _, _ in PHRASES + CHOICES:
        found.setdefault(word, []).append(phrase.format(anyone))
    for rule in _own_rules():
        found.setdefault(rule.keyword, []).append(rule.pattern)
    return {word: rf"(?<= )(?:{'|'.join(patterns)})(?= )" for word, patterns in found.items()}


RULE_SCHEMA = StructType([
    StructField("keyword", StringType()), StructField("pattern", StringType()),
    StructField("label", StringType()), StructField("priority", IntegerType()),
    StructField("confidence", DoubleType()), StructField("base", StringType())])

# One of these occurs wherever some rule can match.
GATE = (r"licen[cs]|copyright|rights reserved|cc by|spdx|public domain|warranty|permission (?:is|to)|held liable|"
        r"redistribution and| (?:mit|bsd|isc|(?:a|l)?gplv?[0-9]?|[me]pl|cc0|zlib|wtfpl|odbl|eupl|cddl|"
        r"apache|creative commons) ")


def _spaces(text):
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def detect(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words`` and ``detections``, sorted structs of ``start`` and
    ``end`` (words from 0, end exclusive), ``label``, ``confidence`` and ``base``."""
    spark = docs.sparkSession
    # The rule table is part of this module (a few hundred rows), so it is safe to broadcast.
    rules = signatures()
    table = spark.createDataFrame(
        [(r.keyword, rf"(?<= ){r.pattern}(?= )", r.label, r.priority, r.confidence,
          "base" if r.base else None) for r in rules], RULE_SCHEMA)
    joined = docs.select(
        F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text")).alias("doc"),
        F.concat(F.lit(" "), F.trim(F.regexp_replace(
            fold_case(F.coalesce(F.col(text), F.lit(""))), SYMBOL_GAP, " ")), F.lit(" "),
        ).alias("body"))
    counted = joined.select(
        "doc", "body",
        F.when(F.col("body") == "  ", 0).otherwise(_spaces(F.col("body")) - 1).alias("n_words"))
    # The empty keyword stands for the document itself, so that each one yields a row.
    body = F.col("body")
    keywords = F.array_compact(F.array(*[
        F.when(body.contains(word) & body.rlike(pattern), F.lit(word))
        for word, pattern in trials().items()]))
    hinted = counted.select("doc", "body", "n_words", F.explode(F.array_append(
        F.when(body.rlike(GATE), keywords).otherwise(F.array().cast("array<string>")),
        F.lit(""))).alias("keyword"))
    own = spark.range(1).select(F.lit("").alias("keyword"), *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in RULE_SCHEMA.fields[1:]])
    tried = hinted.join(F.broadcast(table.unionByName(own)), "keyword")
    matched = tried.filter(F.col("pattern").isNull() | F.expr("body rlike pattern"))
    # A text cut at a rule's matches gives their places: count the spaces up to each.
    pieces = F.expr("split(body, pattern)")
    hits = F.expr("regexp_extract_all(body, pattern, 0)")
    places = F.transform(F.arrays_zip(hits.alias("hit"), pieces.alias("gap")), lambda m, i: F.struct(
        i.alias("i"), _spaces(m["gap"]).alias("gap"), _spaces(m["hit"]).alias("inner")))
    rows = matched.select(
        "doc", "n_words", "pattern", "label", "priority", "confidence", "base",
        F.explode_outer(F.when(F.col("pattern").isNotNull(),
                               F.filter(places, lambda m: m["inner"].isNotNull()))).alias("m"))
    end = running_end(F.col("m.gap") + F.col("m.inner"), ["doc", "pattern"], "m.i")
    spans = rows.withColumn("end", end).select(
        "doc", "n_words", "label", "priority", "confidence", F.col("base").isNotNull().alias("base"),
        "end", (F.col("end") - F.col("m.inner") - 1).alias("start"))
    return _suppress(spans).groupBy("doc").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.sort_array(F.collect_set(F.when(F.col("start").isNotNull(), F.struct(
            "start", "end", "label", "confidence", "base")))).alias("detections")
    ).select(F.col("doc.id").alias(doc_id), "n_words", "detections")


def _suppress(spans: DataFrame) -> DataFrame:
    """Drop detections that lie inside one of higher priority or a longer one of their own; base
    phrases stay.

    In order of start, a detection lies inside an earlier one exactly if the furthest end so far
    reaches its own end, so running maxima for each priority suffice.
    """
    order = Window.partitionBy("doc").orderBy("start")
    upto = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rangeBetween(Window.unboundedPreceding, -1)
    inside = F.lit(False)
    for rank in range(1, 6):
        end = F.when(F.col("priority") == rank, F.col("end"))
        furthest, earlier = (F.coalesce(F.max(end).over(w), F.lit(-1)) for w in (upto, before))
        inside = inside | ((F.col("priority") < rank) & (furthest >= F.col("end"))) | (
            (F.col("priority") == rank) & ((furthest > F.col("end")) | (earlier >= F.col("end"))))
    return spans.withColumn("inside", inside).filter(
        F.col("start").isNull() | F.col("base") | ~F.col("inside")).drop("inside")
