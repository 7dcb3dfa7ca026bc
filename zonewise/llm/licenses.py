"""Licence detection: ordered signature rules over the words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonewise.llm.columns import PLAIN_WORD, let, lower_ascii, pack, unpack, words

#: Phrases that name a licence beyond doubt. They are never suppressed.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label and how the licence is named, in words joined by single blanks.
NAMES = (
    ("mit", r"(mit|expat|x11)"),
    ("apache-2", r"(apache (software )?(license )?(version |v )?2( 0)?|asl 2( 0)?)"),
    ("apache-1.1", r"apache (software )?(license )?(version |v )?1 1"),
    ("gpl-2", r"(gnu )?(general public license|gpl) (version |v )?2( 0)?|gplv2"),
    ("gpl-3", r"(gnu )?(general public license|gpl) (version |v )?3( 0)?|gplv3"),
    ("lgpl-2.1", r"(gnu )?(lesser general public license|lgpl) (version |v )?2 1|lgplv2 1"),
    ("lgpl-3", r"(gnu )?(lesser general public license|lgpl) (version |v )?3( 0)?|lgplv3"),
    ("agpl-3", r"(gnu )?(affero general public license|agpl) (version |v )?3( 0)?|agplv3"),
    ("gfdl", r"(gnu )?(free documentation license|gfdl)"),
    ("bsd-2-clause", r"((simplified|freebsd) bsd|bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("bsd-3-clause", r"((new|revised|modified) bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4-clause", r"((original|old) bsd|bsd 4 clause|4 clause bsd|four clause bsd)"),
    ("0bsd", r"(0bsd|zero clause bsd|bsd zero clause)"),
    ("isc", r"isc"),
    ("zlib", r"(zlib|zlib libpng)"),
    ("mpl-1.1", r"(mozilla public license|mpl) (version |v )?1 1"),
    ("mpl-2", r"(mozilla public license|mpl) (version |v )?2( 0)?"),
    ("epl-1", r"(eclipse public license|epl) (version |v )?1( 0)?"),
    ("epl-2", r"(eclipse public license|epl) (version |v )?2( 0)?"),
    ("cddl-1", r"(common development and distribution license|cddl)( (version |v )?1 [01])?"),
    ("eupl-1.2", r"(european union public licence|eupl) (version |v )?1 2"),
    ("artistic-2", r"artistic (license )?(version |v )?2( 0)?"),
    ("boost-1", r"(boost software license|bsl|boost)( (version |v )?1( 0)?)?"),
    ("unlicense", r"(the )?unlicense"),
    ("wtfpl", r"(wtfpl|do what the fuck you want to public license)"),
    ("postgresql", r"postgresql"),
    ("python-2", r"(python software foundation|psf)( (license )?(version |v )?2( 0)?)?"),
    ("ofl-1.1", r"(sil open font license|open font license|ofl)( (version |v )?1 1)?"),
    ("ms-pl", r"(microsoft public license|ms pl)"),
    ("odbl", r"(open database license|odbl)( (version |v )?1( 0)?)?"),
    ("cc0", r"(cc0|cc zero|creative commons zero)( 1 0)?( universal)?"),
    ("cc-by", r"(cc by|creative commons attribution)( \d \d)?"),
    ("cc-by-sa", r"(cc by sa|creative commons attribution share ?alike)( \d \d)?"),
    ("cc-by-nd", r"(cc by nd|creative commons attribution no ?deriv(ative)?s)( \d \d)?"),
    ("cc-by-nc", r"(cc by nc|creative commons attribution non ?commercial)( \d \d)?"),
    ("cc-by-nc-sa", r"(cc by nc sa|creative commons attribution non ?commercial share ?alike)( \d \d)?"),
    ("cc-by-nc-nd", r"(cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( \d \d)?"),
    ("apache-1", r"apache (software )?(license )?(version |v )?1 0"),
    ("gpl-1", r"(gnu )?(general public license|gpl) (version |v )?1( 0)?|gplv1"),
    ("lgpl-2", r"(gnu )?(library general public license|lgpl) (version |v )?2( 0)?|lgplv2"),
    ("mpl-1", r"(mozilla public license|mpl) (version |v )?1 0"),
    ("eupl-1.1", r"(european union public licen[sc]e|eupl) (version |v )?1 1"),
    ("artistic-1", r"(perl )?artistic (license )?(version |v )?1( 0)?"),
    ("cpl-1", r"(common public license (version |v )?1( 0)?|cpl 1 0)"),
    ("osl-3", r"(open software license|osl) (version |v )?3( 0)?"),
    ("afl-3", r"(academic free license|afl) (version |v )?3( 0)?"),
    ("php-3", r"php (license )?(version |v )?3( 0\d?)?"),
    ("zpl-2", r"(zope public license|zpl) (version |v )?2( [01])?"),
    ("lppl-1", r"(latex project public license|lppl) (version |v )?1( \d\w?)?"),
    ("cecill-2", r"cecill (version |v )?2( [01])?"),
    ("cecill-b", r"cecill b"),
    ("cecill-c", r"cecill c"),
    ("mit-0", r"(mit 0|mit no attribution)"),
    ("ms-rl", r"(microsoft reciprocal license|ms rl)"),
    ("ncsa", r"(university of illinois (open source|ncsa)|uiuc|ncsa)"),
    ("openssl", r"openssl"),
    ("ssleay", r"ssleay"),
    ("ruby", r"ruby"),
    ("vim", r"vim"),
    ("curl", r"curl"),
    ("libpng", r"libpng"),
    ("ijg", r"(independent jpeg group|ijg)"),
    ("freetype", r"(freetype( project)?|ftl)"),
    ("icu", r"icu"),
    ("unicode", r"unicode( dfs 201[56]| inc| v3)?"),
    ("w3c", r"w3c( software)?( notice and)?"),
    ("beerware", r"beer ?ware"),
    ("json", r"json"),
    ("qpl-1", r"(q public license|qpl)( (version |v )?1 0)?"),
    ("ipl-1", r"ibm public license( (version |v )?1 0)?"),
    ("sleepycat", r"sleepycat"),
    ("bsl-1.1", r"(business source license|busl)( (version |v )?1 1)?"),
    ("sspl-1", r"(server side public license|sspl)( (version |v )?1( 0)?)?"),
    ("elastic-2", r"elastic license( (version |v )?2( 0)?)?"),
    ("mulan-2", r"mulan (psl|permissive software license)( (version |v )?2( 0)?)?"),
    ("upl-1", r"(universal permissive license|upl)( (version |v )?1( 0)?)?"),
    ("blueoak-1", r"blue ?oak( model license)?( 1 0 0)?"),
    ("hpnd", r"(historical permission notice and disclaimer|hpnd)"),
    ("odc-by", r"(open data commons attribution|odc by)( (version |v )?1 0)?"),
    ("pddl", r"(public domain dedication and license|pddl)( (version |v )?1 0)?"),
    ("ogl-3", r"open government licen[sc]e (version |v )?3( 0)?"),
    ("openrail", r"(bigscience |creativeml )?open ?rail( \+?\+?m)?"),
    ("llama", r"llama (2|3|3 \d) community"),
)
#: Names without a version. They do not count where the text also names a version.
FAMILIES = (
    ("apache", r"(apache (software )?(foundation )?license|apache|asl)"),
    ("gpl", r"(gnu )?(general public licen[sc]e|gpl)"),
    ("lgpl", r"(gnu )?((lesser|library) general public licen[sc]e|lgpl)"),
    ("agpl", r"(gnu )?(affero general public licen[sc]e|agpl)"),
    ("bsd", r"(bsd( style)?|berkeley software distribution)"),
    ("mpl", r"(mozilla public licen[sc]e|mozilla|mpl)"),
    ("epl", r"(eclipse public licen[sc]e|epl)"),
    ("eupl", r"(european union public licen[sc]e|eupl)"),
    ("artistic", r"(perl )?artistic"),
    ("cpl", r"common public licen[sc]e"),
    ("osl", r"open software licen[sc]e"),
    ("afl", r"academic free licen[sc]e"),
    ("php", r"php"),
    ("zpl", r"(zope public licen[sc]e|zpl)"),
    ("lppl", r"(latex project public licen[sc]e|lppl)"),
    ("cecill", r"cecill"),
)
#: How a text declares a licence that it names: pattern, priority (1 is best), score.
DECLARATIONS = (
    (r"spdx license identifier {name}( only| or later)?", 1, 1.0),
    (
        r"(licensed|released|distributed|available|published|provided|redistributed) "
        r"under (the )?(terms of )?(the )?{name}( licen[sc]e)?",
        2,
        0.95,
    ),
    (r"(subject to|governed by|covered by|in accordance with) (the )?(terms of )?(the )?{name}( licen[sc]e)?", 2, 0.9),
    (r"licen[sc]ed?( is| as| type)? (the )?{name}", 3, 0.85),
    (r"(the )?{name} licen[sc]e", 4, 0.7),
)
_GNU = r"public license as published by the free software foundation (either )?(in )?"
#: Notices that texts carry as their licences recommend, as sure as a declaration.
NOTICES = (
    ("gpl-2", rf"gnu general {_GNU}version 2( of the license)?"),
    ("gpl-3", rf"gnu general {_GNU}version 3( of the license)?"),
    ("lgpl-2", rf"gnu library general {_GNU}version 2( of the license)?"),
    ("lgpl-2.1", rf"gnu lesser general {_GNU}version 2 1( of the license)?"),
    ("lgpl-3", rf"gnu lesser general {_GNU}version 3( of the license)?"),
    ("agpl-3", rf"gnu affero general {_GNU}version 3( of the license)?"),
    ("apache-2", r"apache org licenses license 2 0"),
    ("mpl-2", r"subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", r"subject to the mozilla public license version 1 1"),
    ("epl-1", r"eclipse public license v1 0"),
    ("epl-2", r"eclipse public license v( )?2 0"),
    ("gfdl", r"under the terms of the gnu free documentation license"),
    ("bsd", r"governed by a bsd style license"),
    ("boost-1", r"distributed under the boost software license"),
    ("perl", r"under the same terms as perl( itself)?"),
)
#: Sentences of the licence texts themselves, and general notices.
SENTENCES = (
    ("mit", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("isc", r"permission to use copy modify and distribute this software for any purpose with or without fee"),
    ("bsd", r"redistributions of source code must retain the above copyright notice .{1,200} reserved"),
    ("bsd", r"this software is provided by the (copyright holders|regents|author) and contributors as is"),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display"),
    ("apache", r"unless required by applicable law or agreed to in writing software distributed under the license"),
    ("apache-2", r"terms and conditions for use reproduction and distribution 1 definitions license shall mean"),
    ("apache-1.1", r"this product includes software developed by the apache software foundation"),
    ("gpl", r"the licenses for most software are designed to take away your freedom"),
    ("gpl-3", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl", r"this license the lesser general public license applies to some specially designated software"),
    ("lgpl-3", r"incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("agpl-3", r"the gnu affero general public license is a free copyleft license"),
    ("mpl", r"this source code form is subject to the terms of the mozilla public license"),
    ("mpl-2", r"incompatible with secondary licenses .{1,80} under the terms"),
    ("epl", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("cddl-1", r"contents of this file are subject to the terms of the common development and distribution license"),
    ("artistic", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("boost-1", r"obtaining a copy of the software and accompanying documentation covered by this license"),
    ("zlib", r"the origin of this software must not be misrepresented"),
    ("zlib", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("postgresql", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee"),
    ("python-2", r"psf is making python available to licensee .{0,40}under"),
    ("openssl", r"this product includes software developed by the openssl project"),
    ("ssleay", r"this product includes cryptographic software written by eric young"),
    ("ijg", r"this software is based in part on the work of the independent jpeg group"),
    ("json", r"the software shall be used for good not evil"),
    ("ofl-1.1", r"the font software may be sold as part of a larger software package"),
    ("ncsa", r"permission is hereby granted .{1,300} to deal with the software without restriction"),
    ("cc0", r"waives? all .{0,60}rights to the work .{0,40}under copyright"),
    ("creative-commons", r"this work is licensed under a creative commons"),
    ("public-domain", r"this (work|file|software|code) is (in )?the public domain"),
    ("proprietary", r"unauthorized (copying|use|distribution) of this (file|software) .{0,60}is strictly prohibited"),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", r"neither the name of .{1,80} may be used to endorse or promote products"),
    ("zlib", r"this software is provided as is without any express or implied warranty"),
    ("gpl", r"this program is free software you can redistribute it and or modify it"),
    ("lgpl", r"this library is free software you can redistribute it and or modify it"),
    ("gpl", r"gnu general public license"),
    ("gpl-2", r"gnu general public license (version |v )?2( 0)?"),
    ("gpl-3", r"gnu general public license (version |v )?3( 0)?"),
    ("lgpl", r"gnu (lesser|library) general public license"),
    ("lgpl-2.1", r"gnu lesser general public license (version |v )?2 1"),
    ("lgpl-3", r"gnu lesser general public license (version |v )?3( 0)?"),
    ("agpl", r"gnu affero general public license"),
    ("agpl-3", r"gnu affero general public license (version |v )?3( 0)?"),
    ("gfdl", r"gnu free documentation license"),
    ("mpl", r"mozilla public license"),
    ("mpl-1.1", r"mozilla public license (version |v )?1 1"),
    ("mpl-2", r"mozilla public license (version |v )?2( 0)?"),
    ("epl", r"eclipse public license"),
    ("epl-1", r"eclipse public license (version |v )?1( 0)?"),
    ("epl-2", r"eclipse public license (version |v )?2( 0)?"),
    ("eupl", r"european union public licen[sc]e"),
    ("cddl-1", r"common development and distribution license"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", r"(dedicated to|released into|placed in|in) the public domain"),
    ("all-rights-reserved", r"all rights reserved"),
    ("proprietary", r"(proprietary and confidential|confidential and proprietary)"),
    ("creative-commons", r"creative commons"),
)
SENTENCE_PRIORITY, SENTENCE_SCORE = 5, 0.6
NOTICE_RANK = 2, 0.95
#: Every match of a phrase, declaration or sentence has one of these words in it.
KEYWORDS = (
    "license licence licensed licenced spdx under cc subject governed covered accordance permission "
    "redistribution neither software library public reserved proprietary creative licenses prohibited"
).split()

_SPANS = "array<struct<start:int,n:int>>"


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


#: Items that share one array while they are put out.
BLOCK = 256


def _running(items: Column, state: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """All arrays that ``step`` makes of the state and the next item, put together.

    It also returns the next state. ``none`` is an empty array of the result's
    type. Appending copies an array, so a long one is made in blocks.
    """
    def add(done: Column, item: Column) -> Column:
        following, out = step(done["state"], item)
        return F.struct(following.alias("state"), F.concat(done["out"], out).alias("out"))

    def add_block(done: Column, block: Column) -> Column:
        items_done = F.aggregate(block, F.struct(done["state"].alias("state"), none.alias("out")), add)
        return let(items_done, lambda x: F.struct(
            x["state"].alias("state"), F.concat(done["blocks"], F.array(x["out"])).alias("blocks")
        ))

    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda start: F.slice(items, start, F.lit(BLOCK)))
    start = F.struct(state.alias("state"), F.array(none).alias("blocks"))
    return F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["blocks"]))


def _places(line: Column, pattern: Column) -> Column:
    """(start, n) in words of every match in ``line``, which has a blank before each word.

    ``pattern`` starts with a blank, so that the blanks before a match count the words.
    """
    def spans(parts: Column) -> Column:
        def add(at: Column, i: Column) -> tuple[Column, Column]:
            start, n = at + _blanks(F.get(parts["between"], i)), _blanks(F.get(parts["hits"], i))
            return start + n, F.array(F.struct(start.alias("start"), n.alias("n")))

        each = F.transform(parts["hits"], lambda _, i: i)
        return _running(each, F.lit(0), F.array().cast(_SPANS), add)

    hits = F.regexp_extract_all(line, pattern, F.lit(0))
    return let(F.struct(hits.alias("hits"), F.split(line, pattern, -1).alias("between")), spans)


def _rules(line: Column) -> Column:
    """The signature rules whose licence name, or sentence, stands in ``line``."""
    def standing(rules: list[tuple[str, Column]]) -> Column:
        # Literal patterns are compiled once, not for every text.
        return F.array_compact(F.array(*[F.when(F.rlike(line, F.lit(f" (?:{pattern}) ")), found) for pattern, found in rules]))

    present = standing([
        (name, F.struct(F.lit(label).alias("label"), F.lit(f"(?:{name})").alias("name"))) for label, name in NAMES + FAMILIES
    ])

    def rule(label: Column, pattern: Column, priority: int, score: float) -> Column:
        return F.struct(
            label.alias("label"),
            F.concat(F.lit(" "), pattern, F.lit("(?= )")).alias("pattern"),
            F.lit(priority).alias("priority"),
            F.lit(score).alias("score"),
        )

    declared = F.transform(
        present,
        lambda x: F.array(*[
            rule(x["label"], F.replace(F.lit(pattern), F.lit("{name}"), x["name"]), priority, score)
            for pattern, priority, score in DECLARATIONS
        ]),
    )
    fixed = [(NOTICES, *NOTICE_RANK), (SENTENCES, SENTENCE_PRIORITY, SENTENCE_SCORE)]
    sentences = standing([
        (pattern, rule(F.lit(label), F.lit(f"(?:{pattern})"), priority, score))
        for rules, priority, score in fixed for label, pattern in rules
    ])
    return F.concat(F.flatten(declared), sentences)


def _versioned(found: Column) -> Column:
    """``found`` without names of a family of which a version was found too."""
    families = [label for label, _ in FAMILIES]
    labels = F.array_distinct(F.transform(found, lambda x: x["label"]))
    explained = let(labels, lambda named: F.filter(
        named, lambda x: x.isin(families) & F.exists(named, lambda y: F.startswith(y, F.concat(x, F.lit("-"))))
    ))
    return let(explained, lambda gone: F.filter(found, lambda x: ~F.array_contains(gone, x["label"])))


def _outermost(found: Column) -> Column:
    """Detections that lie in no other one of the same or a better priority."""
    def add(ends: Column, x: Column) -> tuple[Column, Column]:
        end = x["start"] + x["n"]
        covered = F.array_max(F.slice(ends, 1, x["priority"])) >= end
        longer = F.transform(ends, lambda e, i: F.when(i == x["priority"] - 1, F.greatest(e, end)).otherwise(e))
        return longer, F.filter(F.array(x), lambda _: ~covered)

    ends = F.array(*[F.lit(-1)] * SENTENCE_PRIORITY)
    return _running(found, ends, F.filter(found, lambda _: F.lit(False)), add)


def _detections(line: Column) -> Column:
    """All rules' matches, outer ones first, without those that others explain."""
    def matches(rule: Column) -> Column:
        return F.transform(
            _places(line, rule["pattern"]),
            lambda s: F.struct(
                s["start"].alias("start"),
                (-s["n"]).alias("shorter"),
                rule["priority"].alias("priority"),
                rule["label"].alias("label"),
                rule["score"].alias("score"),
                s["n"].alias("n"),
            ),
        )

    found = F.sort_array(F.flatten(F.transform(_rules(line), matches)))
    return F.transform(
        let(let(found, _outermost), _versioned), lambda x: F.struct(x["label"], x["start"], x["n"], x["priority"], x["score"])
    )


def _phrases(line: Column) -> Column:
    def places(phrase: str, label: str) -> Column:
        # The look-ahead leaves the words unread, so that places may overlap.
        spans = _places(line, F.lit(f" (?={phrase} )"))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(label).alias("label")))

    return F.flatten(F.array(*[places(phrase, label) for phrase, label in PHRASES.items()]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the licences that each text names.

    Texts are compared as words with A-Z in lower case, without punctuation.
    ``phrases`` holds (start, label) of every place of a phrase in ``PHRASES``.
    ``detections`` holds (label, start, n, priority, score) of the signature
    rules' matches: each licence name in each form of declaration, then
    notices and sentences of licence texts. One inside another of the same or a
    better priority is left out, so "CC BY-NC" is not also "CC BY", and "GPL" is
    where a version of it is found anywhere in the text. Also added are
    ``n_words``, ``labels`` (of both, distinct and sorted) and ``score``, that
    of the surest find or 0.

    Most texts hold none of ``KEYWORDS`` and cost a look at each word; in the others,
    only rules run whose licence name occurs. All in one projection without a
    shuffle. A NULL text has no words. Columns of ``docs`` pass through, except
    those named as an added one.
    """
    def find(tokens: Column) -> Column:
        line = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
        found = let(line, lambda x: F.struct(_phrases(x).alias("phrases"), _detections(x).alias("detections")))
        named = F.arrays_overlap(tokens, F.array(*[F.lit(k) for k in KEYWORDS]))
        return F.struct(F.size(tokens).cast("long").alias("n_words"), F.when(named, found).alias("finds"))

    tokens = words(lower_ascii(F.col("row.text")), PLAIN_WORD)
    scanned = pack(docs).select("row", let(tokens, find).alias("found")).select("row", "found.n_words", F.col("found.finds").alias("found"))
    phrases = F.coalesce(F.col("found.phrases"), F.array().cast("array<struct<start:int,label:string>>"))
    detections = F.coalesce(
        F.col("found.detections"),
        F.array().cast("array<struct<label:string,start:int,n:int,priority:int,score:double>>"),
    )
    return unpack(
        scanned,
        n_words=F.col("n_words"),
        phrases=phrases,
        detections=detections,
        labels=F.array_sort(F.array_distinct(F.concat(phrases["label"], detections["label"]))),
        score=F.when(F.size(phrases) > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(detections["score"]), F.lit(0.0))),
    )
