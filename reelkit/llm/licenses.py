"""License detection by ordered signature rules.

A rule has a keyword and a regular expression over a text's words, which are
lower-cased and joined by single spaces. A text that holds none of the gate's
stems is skipped; of the others, only the rules whose keyword occurs are
tried. Every detection has the priority of its rule: the full notices come
first, then tags, then bare names, then general wording. A detection inside
the interval of another one of higher priority, or inside a longer one of the
same priority, is suppressed, so "gnu lesser general public license" does not
also count as the general public license.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkit.llm.spans import let, match_spans

#: Letters, digits and everything beyond ASCII; the others are listed singly.
_BETWEEN = "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum())
WORD = f"[^{_BETWEEN}]+"
GATE = (r"(?i)licen[sc]|copyright|reserved|spdx|wtfpl"
        r"|public[^0-9A-Za-z]+domain|creative[^0-9A-Za-z]+commons"
        r"|permission|redistribut|unencumbered|confidential|zlib|cecill"
        r"|cc0|cc[^0-9A-Za-z]+by|gpl|bsd"
        r"|(?:released|distributed|available|published)[^0-9A-Za-z]+under")

#: Phrases whose places are counted, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"),
           ("all rights reserved", "reserved"))

#: label, keyword, name of the license as a regular expression over its words.
NAMES = (
    ("afl", "academic", r"academic free license"),
    ("agpl", "affero", r"gnu affero general public license"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("apsl", "apple", r"apple public source license"),
    ("artistic", "artistic", r"artistic license"),
    ("blueoak", "blue", r"blue oak model license"),
    ("boost", "boost", r"boost software license"),
    ("bsd", "bsd", r"(?:new |simplified |modified )?bsd(?: [0-4] clause)?(?: license)?"),
    ("bsl", "business", r"business source license"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "zero", r"creative commons zero"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-nc", "nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "nc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "nc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "commons", r"creative commons attribution"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike"),
    ("cddl", "development", r"common development and distribution license"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: license)?"),
    ("cpl", "common", r"common public license"),
    ("ecl", "educational", r"educational community license"),
    ("epl", "eclipse", r"eclipse public license"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("gfdl", "documentation", r"gnu free documentation license"),
    ("gpl", "gpl", r"gpl ?(?:v ?)?[23](?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("isc", "isc", r"isc license"),
    ("lgpl", "lesser", r"gnu lesser general public license"),
    ("lgpl", "library", r"gnu library general public license"),
    ("lppl", "latex", r"latex project public license"),
    ("mit", "mit", r"mit license"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("odbl", "database", r"open (?:data commons open )?database license"),
    ("ofl", "font", r"sil open font license"),
    ("openssl", "openssl", r"openssl license"),
    ("osl", "open", r"open software license"),
    ("php", "php", r"php license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("psf", "python", r"python software foundation license"),
    ("ruby", "ruby", r"ruby license"),
    ("sspl", "server", r"server side public license"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("upl", "universal", r"universal permissive license"),
    ("vim", "vim", r"vim license"),
    ("w3c", "w3c", r"w3c software notice and license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("zpl", "zope", r"zope public license"),
)

#: label, first letters, SPDX identifier as a regular expression over its words,
#: without a version. Where the rest also names a program, a version must follow.
IDENTIFIERS = (
    ("afl", "afl", r"afl"),
    ("agpl", "agpl", r"agpl"),
    ("apache", "apache", r"apache(?= ?(?:version |v ?)?[12])"),
    ("apsl", "apsl", r"apsl"),
    ("artistic", "artistic", r"artistic(?= [12])"),
    ("blueoak", "blueoak", r"blueoak"),
    ("boost", "bsl", r"bsl(?= 1 0)"),
    ("bsd", "0bsd", r"0bsd"),
    ("bsd", "bsd", r"bsd(?: [1-4] clause)?(?: (?:clear|patent|views|uc))?"),
    ("bsl", "bsl", r"bsl(?= 1 1)"),
    ("bsl", "busl", r"busl"),
    ("cc0", "cc0", r"cc0"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by-nc", "cc by nc", r"cc by nc"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cddl", "cddl", r"cddl"),
    ("cecill", "cecill", r"cecill(?: [bc])?"),
    ("cpl", "cpl", r"cpl"),
    ("ecl", "ecl", r"ecl"),
    ("epl", "epl", r"epl"),
    ("eupl", "eupl", r"eupl"),
    ("gfdl", "gfdl", r"gfdl"),
    ("gpl", "gpl", r"gpl"),
    ("isc", "isc", r"isc"),
    ("lgpl", "lgpl", r"lgpl"),
    ("lppl", "lppl", r"lppl(?: 1 3[ac])?"),
    ("mit", "mit", r"mit"),
    ("mpl", "mpl", r"mpl"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("ms-rl", "ms rl", r"ms rl"),
    ("ncsa", "ncsa", r"ncsa"),
    ("odbl", "odbl", r"odbl"),
    ("ofl", "ofl", r"ofl"),
    ("openssl", "openssl", r"openssl"),
    ("osl", "osl", r"osl"),
    ("php", "php", r"php(?= 3)"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf", "psf", r"psf"),
    ("psf", "python", r"python(?= 2)"),
    ("ruby", "ruby", r"ruby"),
    ("sspl", "sspl", r"sspl"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl", "upl", r"upl"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib"),
    ("zpl", "zpl", r"zpl"),
)
#: What may follow an identifier: a version, and which other ones are allowed.
NUMBER = (r"(?: ?(?:version |v ?)?[0-9]{1,8}(?: [0-9]{1,2}){0,2})?"
          r"(?: only| or later)?")
#: Programs that share their license's identifier: "released under" may mean them.
PROGRAMS = ("openssl", "php", "postgresql", "psf", "ruby", "vim")

#: label, keyword, wording that stands for a license without naming it.
WORDING = (
    ("mit", "charge", r"permission is hereby granted free of charge to any person"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software"
                   r" for any purpose with or without fee"),
    ("bsd", "binary", r"redistribution and use in source and binary forms"
                      r" with or without modification"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of"
                            r" the gnu general public license"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the"
                                  r" public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to public license"),
    ("public-domain", "domain", r"public domain"),
    ("reserved", "reserved", r"all rights reserved"),
    ("proprietary", "confidential", r"proprietary and confidential"),
)

#: How sure a detection of each priority makes us.
CONFIDENCE = (1.0, 0.9, 0.7, 0.5)


def whole(pattern: str) -> str:
    """``pattern`` where it begins and ends with a word."""
    return rf"(?<![^ ]){pattern}(?![^ ])"


def rules() -> list[tuple[str, str, str, int]]:
    """Every rule as (label, keyword, pattern, priority; 0 is the highest).

    Each named license has three rules: its notice, its tag and its bare name.
    Each identifier has one, its notice; ``_tagged`` finds it in tags.
    """
    notice = r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?"
    version = r"(?: (?:version |v ?)?[0-9](?: [0-9])*)?"
    made = []
    for label, keyword, name in NAMES:
        made.append((label, keyword, whole(notice + f"(?:terms of the )?{name}{version}"), 0))
        made.append((label, keyword, whole(f"spdx license identifier {name}{version}"), 1))
        made.append((label, keyword, whole(name + version), 2))
    for label, letters, name in IDENTIFIERS:
        under = r"licen[sc]ed under (?:the )?" if label in PROGRAMS else notice
        made.append((label, f" {letters}", whole(f"{under}(?:terms of the )?{name}{NUMBER}"), 0))
    made += [(label, keyword, whole(words), 3 if len(words) < 30 else 0)
             for label, keyword, words in WORDING]
    return made


def _tagged(joined: Column) -> Column:
    """(label, priority, start, end) of every identifier in a tag, which may
    join several by "or" and "and" and grant exceptions."""
    tag = "spdx license identifier"
    one = (f"(?:{'|'.join(name for _, _, name in IDENTIFIERS)}){NUMBER}"
           r"(?: with(?: [^ ]+){1,6}? exception(?: [0-9]+){0,3})?")
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(letters).alias("letters"),
                               F.lit(whole(name + NUMBER)).alias("pattern"))
                      for label, letters, name in IDENTIFIERS])

    def within(place: Column) -> Column:
        start = place["start"]
        said = F.substring(joined, start + 1, place["end"] - start)
        return let(said, lambda s: F.flatten(F.transform(
            F.filter(table, lambda r: F.contains(s, r["letters"])),
            lambda r: F.transform(match_spans(s, r["pattern"]), lambda m: F.struct(
                r["label"].alias("label"), F.lit(1).alias("priority"),
                (start + m["start"]).alias("start"), (start + m["end"]).alias("end"))))))

    tags = match_spans(F.when(F.contains(joined, F.lit(tag)), joined).otherwise(""),
                       whole(f"{tag} {one}(?: (?:or|and) {one})*"))
    return F.flatten(F.transform(tags, within))


def _detections(joined: Column) -> Column:
    """(label, priority, start, end) of every rule match in the joined words."""
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(pattern).alias("pattern"), F.lit(priority).alias("priority"))
                      for label, keyword, pattern, priority in rules()])
    tried = F.filter(table, lambda r: F.contains(joined, r["keyword"]))
    return F.concat(_tagged(joined), F.flatten(F.transform(tried, lambda r: F.transform(
        match_spans(joined, r["pattern"]), lambda s: F.struct(
            r["label"].alias("label"), r["priority"].alias("priority"),
            s["start"].alias("start"), s["end"].alias("end"))))))


def _unsuppressed(found: Column) -> Column:
    """Detections that no better one contains; of equals, all stay."""
    def better(a: Column, b: Column) -> Column:
        inside = (a["start"] <= b["start"]) & (a["end"] >= b["end"])
        longer = a["end"] - a["start"] > b["end"] - b["start"]
        return inside & ((a["priority"] < b["priority"])
                         | ((a["priority"] == b["priority"]) & longer))
    return F.filter(found, lambda b: ~F.exists(found, lambda a: better(a, b)))


def _places(words: Column) -> Column:
    """(word, label) for every place where a phrase's words stand in a row."""
    def starts(phrase: str, label: str) -> Column:
        first, *rest = phrase.split(" ")
        def here(i: Column) -> Column:
            same = F.get(words, i) == first
            for j, word in enumerate(rest, 1):
                same = same & (F.coalesce(F.get(words, i + j), F.lit("")) == word)
            return same
        every = F.transform(words, lambda word, i: F.when(here(i), F.struct(
            i.alias("word"), F.lit(label).alias("label"))))
        return F.filter(every, lambda p: p.isNotNull())
    return F.concat(*[starts(phrase, label) for phrase, label in PHRASES])


def detect(text: Column) -> Column:
    """What a text says about its license, as a struct: ``n_words``;
    ``places``, (word, label) of each counted phrase; ``detections``, (label,
    priority, start, end) left after suppression, in characters of the joined
    words; ``score``, the confidence of the best detection, 0 without one.

    Only A-Z are lower-cased. A null text counts as empty and has no words.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    whole = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(F.translate(whole, upper, lower), F.lit(WORD), F.lit(0))
    kinds = ("array<struct<word:int,label:string>>",
             "array<struct<label:string,priority:int,start:int,end:int>>")

    def of_words(w: Column) -> Column:
        found = let(let(F.array_join(w, " "), _detections), _unsuppressed)
        return F.struct(_places(w).cast(kinds[0]).alias("places"),
                        found.cast(kinds[1]).alias("detections"))

    nothing = F.struct(F.array().cast(kinds[0]).alias("places"),
                       F.array().cast(kinds[1]).alias("detections"))
    scanned = F.when(whole.rlike(GATE), let(words, of_words)).otherwise(nothing)
    sure = F.array(*[F.lit(c) for c in CONFIDENCE])
    return let(scanned, lambda s: F.struct(
        F.regexp_count(whole, F.lit(WORD)).cast("long").alias("n_words"),
        s["places"].alias("places"), s["detections"].alias("detections"),
        F.coalesce(F.array_max(F.transform(s["detections"], lambda d: F.get(sure, d["priority"]))),
                   F.lit(0.0)).alias("score")))
