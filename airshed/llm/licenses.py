"""Licences of files, from their notices or the nearest directory that states one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import stored

OTHER = "LicenseRef-other"


def _version(number: str) -> str:
    """Pattern of a version that follows a licence's name, the word version or a short form."""
    whole = number.removesuffix(".0").replace(".", r"\.")
    end = r"(?:\.0)?" if number.endswith(".0") else ""
    return (r"(?:version|licen[cs]e|apache|gpl|mpl|epl|\bv\.?|\bby|\bsa|\bnc|\bnd|attribution|alike|commercial|"
            rf"derivatives|derivs)[-\s,(v.]*{whole}{end}(?!\.?[0-9])")


def _known_licenses() -> dict[str, tuple[list[str], list[str], list[str]]]:
    """For each SPDX identifier: its notices, patterns that a notice must have, and ones that it must not."""
    known = {
        "MIT": (["Released under the MIT License", "Licensed under the MIT license", "The MIT License (MIT)",
                 "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
                [r"\bmit\b|free of charge, to any person"], []),
        "ISC": (["Licensed under the ISC License", "ISC License",
                 "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted"], [r"\bisc\b|with or without fee"], []),
        "Apache-2.0": (["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
                       ["apache", _version("2.0")], []),
        "BSD-2-Clause": (["Licensed under the BSD 2-Clause License", "Simplified BSD License", "Redistribution and use "
                          "in source and binary forms, with or without modification, are permitted"],
                         ["bsd.*(2-clause|simplified)|simplified bsd|redistribution and use in source"], []),
        "BSD-3-Clause": (["Licensed under the BSD 3-Clause License", "New BSD License", "Neither the name of the "
                          "copyright holder nor the names of its contributors may be used to endorse or promote "
                          "products derived from this software"],
                         [r"bsd.*(3-clause|\bnew\b|revised)|(3-clause|\bnew\b|revised).*bsd|neither the name"], []),
        "CC0-1.0": (["Licensed under CC0 1.0", "Creative Commons CC0 1.0 Universal", "Released under CC0"], [r"\bcc0\b"], []),
        "Unlicense": (["This is free and unencumbered software released into the public domain",
                       "Released under the Unlicense"], ["unencumbered|unlicense"], []),
        "BSL-1.0": (["Distributed under the Boost Software License, Version 1.0"], ["boost", _version("1.0")], []),
    }
    for short, name, versions in (("MPL", "Mozilla", ("1.1", "2.0")), ("EPL", "Eclipse", ("1.0", "2.0"))):
        for v in versions:
            known[f"{short}-{v}"] = ([f"Licensed under the {name} Public License, version {v}", f"Licensed under {short} {v}",
                                      f"This Source Code Form is subject to the terms of the {name} Public License, v. {v}"],
                                     [rf"{name.lower()} public|\b{short.lower()}", _version(v)], [])
    for short, kind, versions in (("GPL", "", ("2.0", "3.0")), ("LGPL", "Lesser ", ("2.1", "3.0")),
                                  ("LGPL", "Library ", ("2.0",)), ("AGPL", "Affero ", ("3.0",))):
        for v in versions:
            n, name = v.removesuffix(".0"), f"GNU {kind}General Public License"
            known[f"{short}-{v}"] = (
                [f"This work is licensed under the {name}, version {n}", f"{name} Version {n}", f"Licensed under {short} {v}",
                 f"it under the terms of the {name} as published by the Free Software Foundation, either version {n} of "
                 "the License, or (at your option) any later version"],
                [rf"{kind.lower()}general public|\b{short.lower()}", _version(v)],
                [] if kind else ["lesser|library|affero|lgpl|agpl"])
    parts = {"NC": ("NonCommercial", r"non-?commercial|\bnc\b"), "SA": ("ShareAlike", r"share-?alike|\bsa\b"),
             "ND": ("NoDerivatives", r"no-?deriv|\bnd\b")}
    for chosen in ((), ("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")):
        short, name = "-".join(["BY", *chosen]), "-".join(["Attribution", *(parts[c][0] for c in chosen)])
        for v in ("2.0", "2.5", "3.0", "4.0"):
            known[f"CC-{short}-{v}"] = (
                [f"Licensed under CC {short} {v}",
                 f"This work is licensed under a Creative Commons {name} {v} International License"],
                [r"creative commons|\bcc\b", _version(v), *(parts[c][1] for c in chosen)],
                [pattern for c, (_, pattern) in parts.items() if c not in chosen])
    return known


LICENSES = _known_licenses()
_MORE_CLAUSES = r"endorse\s+or\s+promote"
# What any notice has, and what states a licence even if it is none of the above.
_NOTICE = (r"(?i)licen[cs]e|\b[al]?gpl|\b[me]pl\b|\bcc0\b|\bcc[- ]by\b|creative commons|hereby granted|neither the name|"
           r"redistribution and use in source|unencumbered")
_STATED = (r"(?i)\b(licensed|released|distributed|published|available) under\b.*(licen[cs]e|gpl|mpl|\bcc\b)|"
           r"general public licen[cs]e|redistribution and use in source|bsd-style licen[cs]e")
# Words too common to tell notices apart.
_STOP = ["a", "and", "any", "are", "as", "by", "for", "in", "is", "it", "not", "of", "or", "the", "this", "to", "with",
         "you"]
_TERM = r"[a-z0-9]+(?:[.\-][a-z0-9]+)*"
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b"


def _terms(line: Column) -> Column:
    return F.filter(F.regexp_extract_all(F.lower(line), F.lit(_TERM), F.lit(0)), lambda t: ~t.isin(_STOP))


def _agreeing(line: Column) -> Column:
    """The licences whose name, version and variant a line in lower case has."""
    def agrees(needed, barred):
        fits = F.lit(True)
        for pattern in needed:
            fits &= line.rlike(pattern)
        for pattern in barred:
            fits &= ~line.rlike(pattern)
        return fits
    return F.array_compact(F.array(*[F.when(agrees(needed, barred), name) for name, (_, needed, barred) in LICENSES.items()]))


def stated_licenses(files: DataFrame, min_cosine: float = 0.6) -> DataFrame:
    """The licence that a line of each file states.

    ``files`` has ``path`` and ``text``.  Every line is a sparse TF-IDF vector,
    compared with every notice by cosine; the file takes the licence of its
    best line.  Three lines in a row are also read as one, since notices wrap.
    A licence is named only where its name, version and variant are all stated;
    files that state another one get ``OTHER`` with a cosine of 0.  Returns ``path``, ``license`` and ``cosine`` for files with a line that
    reaches ``min_cosine``.  Every term weighs by the number of files that have
    it, so ordinary words around a notice count little.
    """
    spark = files.sparkSession
    notices = spark.createDataFrame(
        [(name, i, text) for name, (texts, _, _) in sorted(LICENSES.items()) for i, text in enumerate(texts)],
        "license string, notice int, text string")
    notice_terms = notices.select("license", "notice", F.explode(_terms(F.col("text"))).alias("term")).groupBy(
        "license", "notice", "term").agg(F.count("*").alias("uses"))
    vocabulary = [r.term for r in notice_terms.select("term").distinct().collect()]

    split = F.split("text", "\n")
    runs = F.transform(F.sequence(F.lit(1), F.size(split)), lambda i: F.array_join(F.slice(split, i, 3), " "))
    lines = files.where(F.col("text").rlike(_NOTICE)).select(
        "path", F.lower("text").rlike(_MORE_CLAUSES).alias("more"), F.lower("text").rlike("advertising materials").alias("old"),
        F.posexplode(F.concat(split, runs)).alias("place", "line")).where(F.col("line").rlike(_NOTICE))
    # The BSD licences open alike; their further clauses tell them apart.
    agreeing = _agreeing(F.lower("line"))
    agreeing = F.when(F.col("old"), F.filter(agreeing, lambda name: ~name.startswith("BSD-"))).when(
        F.col("more"), F.array_remove(agreeing, "BSD-2-Clause")).otherwise(agreeing)
    lines = stored(lines.select("path", "place", "line", agreeing.alias("agreeing")), "notices")
    terms = lines.where(F.size("agreeing") > 0).select("path", "place", _terms(F.col("line")).alias("terms"))
    hits = stored(terms.where(F.exists("terms", lambda t: t.isin(vocabulary)))
                  .select("path", "place", F.explode("terms").alias("term"))
                  .groupBy("path", "place", "term").agg(F.count("*").alias("tf")), "terms")

    rarest = F.log(F.lit(1.0 + files.count())) + 1
    seen = stored(files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
                  .groupBy("term").agg(F.count("*").alias("df")), "term-files")
    idf = rarest - F.log(1.0 + F.coalesce("df", F.lit(0)))
    weights = notice_terms.join(seen, "term", "left").withColumn("idf", idf)
    norms = weights.groupBy("license", "notice").agg(F.sqrt(F.sum((F.col("uses") * F.col("idf")) ** 2)).alias("norm"))
    weights = weights.join(norms, ["license", "notice"]).select(
        "license", "notice", "term", (F.col("uses") * F.col("idf") / F.col("norm")).alias("weight"))

    weighed = hits.join(seen, "term").select("path", "place", "term", (F.col("tf") * idf).alias("value"))
    lengths = weighed.groupBy("path", "place").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    dots = weighed.join(weights, "term").groupBy("path", "place", "license", "notice").agg(
        F.sum(F.col("value") * F.col("weight")).alias("dot"))
    cosine = F.round(F.col("dot") / F.col("length"), 9)
    best = (dots.join(lengths, ["path", "place"]).join(lines, ["path", "place"])
            .where(F.array_contains("agreeing", F.col("license")))
            .select("path", "license", cosine.alias("cosine")).where(F.col("cosine") >= min_cosine))
    other = lines.where(F.col("line").rlike(_STATED)).select("path", F.lit(OTHER).alias("license"), F.lit(0.0).alias("cosine"))
    best = best.unionByName(other)
    return best.groupBy("path").agg(F.max(F.struct("cosine", "license")).alias("best")).select(
        "path", "best.license", "best.cosine")


def file_licenses(files: DataFrame, min_cosine: float = 0.6) -> DataFrame:
    """Licence of every file: its own, else that of the nearest directory above.

    Returns ``path``, ``license``, ``cosine`` of the notice found in the file and
    ``inherited_from``, the directory whose licence file decides where the file
    has no notice.  Licence files are those named LICENSE, COPYING or NOTICE.
    A file with neither, or with a null text and no directory above that states
    one, has a null licence.  Rows with a null path are returned without one.
    """
    stated = stored(stated_licenses(files, min_cosine), "stated-licenses")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    by_folder = stated.where(F.regexp_extract("path", "[^/]*$", 0).rlike(_LICENSE_FILE)).groupBy(
        folder.alias("above")).agg(F.max(F.struct("cosine", "license")).alias("given"))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))).alias("above"))
    nearest = above.distinct().join(by_folder, "above").groupBy("folder").agg(
        F.max_by(F.struct("above", "given.license"), F.length("above")).alias("near"))
    return (files.select("path", folder.alias("folder"))
            .join(stated, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("license", "near.license").alias("license"), "cosine",
                    F.when(F.col("license").isNull(), F.col("near.above")).alias("inherited_from")))
