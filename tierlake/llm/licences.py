"""Licence recognition by sentence rules.

A text becomes a stream of lower-case words in which ends of sentences and of
lines are marked. Known licence sentences are found in it where they begin and
end at a mark, whatever marks lie between their words, so neither wrapping nor
comment signs hide them. A licence is found where the identifiers of a rule
follow each other in the sequence of a text's known sentences. Where several
rules begin with the same sentence the first one holds, and a sentence that one
has used serves no later one, so a long licence is not also reported as the
shorter one it contains. Everything is built-in functions on one row, so texts
are never shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifiers and wordings of sentences that licences and licence notices
# consist of. <a|b|> stands for one of several wordings, * for up to 25 words.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice <(including the next paragraph)|> shall be included in all copies or substantial portions of the Software.",
    "mit-names": "Except as contained in this notice, the name* shall not be used in advertising or otherwise to promote the sale, use or other dealings in * without prior written authorization *.",
    "mit-0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following <acknowledgement|acknowledgment>:",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-1.1-acknowledgment": "The end-user documentation included with the redistribution, if any, must include the following <acknowledgement|acknowledgment>:",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-use": "you may not use <this file|*> except in compliance with the License.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "isc-grant": "Permission to use, copy, modify, <and|and/or> distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, <and|and/or> distribute this software for any purpose with or without fee is hereby granted.",
    "hpnd-grant": "Permission to use, copy, modify, <and|and/or> distribute this software and its documentation for any purpose <and without fee|with or without fee|> is hereby granted <without fee|>, provided that the above copyright notice <appear|appears> in all copies *.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license *",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "wtfpl-title": "Do What The Fuck You Want To Public License",
    "mpl-2.0-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2.0-title": "Mozilla Public License Version 2.0",
    "mpl-1.1-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");",
    "mpl-1.1-title": "Mozilla Public License Version 1.1",
    "epl-1.0-notice": "<This program and the accompanying materials are|> made available under the terms of the Eclipse Public License <v|version|> 1.0 <which *|>",
    "epl-1.0-title": "Eclipse Public License - <v|version> 1.0",
    "epl-2.0-notice": "<This program and the accompanying materials are|> made available under the terms of the Eclipse Public License <v|version|> 2.0 <which *|>",
    "epl-2.0-title": "Eclipse Public License - <v|version> 2.0",
    "artistic-2.0-title": "The Artistic License 2.0",
    "cc0-title": "CC0 1.0 Universal",
}

# Further wordings of the same sentences.
VARIANTS = {
    "bsd-source": ("Redistributions of source code must retain * disclaimer <* unmodified|>.",),
    "bsd-binary": ("Redistributions in binary form must reproduce * disclaimer * distribution.",),
    "bsd-names": (
        "Neither the <name|names> * may be used to endorse or promote products derived from this software without * permission *.",
        "The <name|names> * may not be used to endorse or promote products derived from this software without * permission *.",
    ),
    "apache-grant": ("Licensed under the Apache License, Version 2.0 <(the \"License\")|(the \"Apache License\")> * you may not use * except in compliance with *License.",),
}

# Licences and the sentences that state them. Of rules that begin with the same sentence, the first applies.
RULES = [
    ("X11", ("mit-grant", "mit-notice", "mit-names")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT-0", ("mit-0-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("Apache-1.1", ("bsd-grant", "bsd-source", "bsd-binary", "apache-1.1-acknowledgment")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-title",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("HPND", ("hpnd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("WTFPL", ("wtfpl-title",)),
    ("MPL-2.0", ("mpl-2.0-notice",)),
    ("MPL-2.0", ("mpl-2.0-title",)),
    ("MPL-1.1", ("mpl-1.1-notice",)),
    ("MPL-1.1", ("mpl-1.1-title",)),
    ("EPL-1.0", ("epl-1.0-notice",)),
    ("EPL-1.0", ("epl-1.0-title",)),
    ("EPL-2.0", ("epl-2.0-notice",)),
    ("EPL-2.0", ("epl-2.0-title",)),
    ("Artistic-2.0", ("artistic-2.0-title",)),
    ("CC0-1.0", ("cc0-title",)),
]

# Names of licences in notices such as "Released under the MIT License".
NAMES = {
    "MIT": "<MIT|Expat> <License|>",
    "BSD-2-Clause": "<BSD 2-Clause|2-Clause BSD|Simplified BSD|FreeBSD> <License|>",
    "BSD-3-Clause": "<BSD 3-Clause|3-Clause BSD|New BSD|Modified BSD|Revised BSD> <License|>",
    "Apache-2.0": "Apache <Software|> <License|> <Version|v|> <2|2.0|v2|v2.0> <License|>",
    "ISC": "ISC <License|>",
    "Zlib": "zlib <License|>",
    "BSL-1.0": "Boost Software License <Version|v|> <1.0|>",
    "Unlicense": "Unlicense",
    "MPL-1.1": "<Mozilla Public License|MPL> <Version|v|> <1.1|v1.1>",
    "MPL-2.0": "<Mozilla Public License|MPL> <Version|v|> <2|2.0|v2|v2.0>",
    "EPL-1.0": "<Eclipse Public License|EPL> <Version|v|> <1.0|v1.0>",
    "EPL-2.0": "<Eclipse Public License|EPL> <Version|v|> <2.0|v2.0>",
    "Artistic-2.0": "Artistic License <Version|v|> <2.0|v2.0>",
    "CC0-1.0": "<CC0|Creative Commons Zero> <Version|v|> <1.0|v1.0|> <Universal|> <License|Public Domain Dedication|>",
}

for _code, _name, _versions in (
    ("GPL", "<GNU|> <General Public License|GPL>", {"1.0": "February 1989", "2.0": "June 1991", "3.0": "29 June 2007"}),
    ("LGPL", "<GNU|> <Lesser General Public License|Library General Public License|Lesser GPL|LGPL>", {"2.0": "June 1991", "2.1": "February 1999", "3.0": "29 June 2007"}),
    ("AGPL", "<GNU|> <Affero General Public License|Affero GPL|AGPL>", {"3.0": "19 November 2007"}),
):
    for _version, _date in _versions.items():
        _short = _version.removesuffix(".0")
        _key, _number = f"{_code}-{_version}", f"<{_version}|{_short}>"
        _free = "you can redistribute it and/or modify it under the terms of"
        _fsf = "<as published by the Free Software Foundation|>"
        _later = "<or later|or any later version|or (at your option) any later version|or newer>"
        SENTENCES |= {
            f"{_key}-title": f"{_name} Version {_number}, {_date}",
            f"{_key}-free-later": f"{_free} the {_name} {_fsf} <either|> version {_number} <of the License|> {_fsf} {_later} <*published by the Free Software Foundation|>.",
            f"{_key}-free-only": f"{_free} <the|> {_name} {_fsf} version {_number} <only|> <of the License|> <only|> {_fsf}.",
        }
        VARIANTS[f"{_key}-free-only"] = (f"{_free} version {_number} <only|> of the {_name} {_fsf}.",)
        # Full texts end with a model notice, which says nothing about the text at hand.
        RULES += [
            (f"{_key}-or-later", (f"{_key}-free-later", f"{_key}-title", f"{_key}-free-later")),
            (f"{_key}-or-later", (f"{_key}-free-later",)),
            (f"{_key}-only", (f"{_key}-title", f"{_key}-free-later")),
            (f"{_key}-only", (f"{_key}-title",)),
            (f"{_key}-only", (f"{_key}-free-only",)),
        ]
        _named = f"<{_name} <Version|v|> <{_number}|v{_version}|v{_short}>|<GNU|> {_code}v{_short}>"
        NAMES[f"{_key}-or-later"] = f"{_named} {_later}"
        NAMES[f"{_key}-only"] = f"{_named} <only|>"

for _version in ("1.1", "1.2", "1.3"):
    _name = "GNU Free Documentation License"
    SENTENCES |= {
        f"GFDL-{_version}-title": f"{_name} Version {_version}, <* 2000|* 2002|* 2008>",
        f"GFDL-{_version}-later": f"Permission is granted to copy, distribute and/or modify this document under the terms of the {_name}, Version {_version} or any later version published by the Free Software Foundation;",
    }
    RULES += [
        (f"GFDL-{_version}-only", (f"GFDL-{_version}-title", f"GFDL-{_version}-later")),
        (f"GFDL-{_version}-only", (f"GFDL-{_version}-title",)),
        (f"GFDL-{_version}-or-later", (f"GFDL-{_version}-later",)),
    ]

for _code, _name in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution <ShareAlike|Share Alike>"),
    ("BY-ND", "Attribution <NoDerivatives|NoDerivs|No Derivatives>"),
    ("BY-NC", "Attribution <NonCommercial|Non Commercial>"),
    ("BY-NC-SA", "Attribution <NonCommercial|Non Commercial> <ShareAlike|Share Alike>"),
    ("BY-NC-ND", "Attribution <NonCommercial|Non Commercial> <NoDerivatives|NoDerivs|No Derivatives>"),
):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _key = f"CC-{_code}-{_version}"
        NAMES[_key] = f"<CC {_code}|Creative Commons {_name} <License|>|Creative Commons {_code}> <Version|v|> <{_version}|v{_version}> <International|Unported|Generic|> <Public|> <License|>"
        SENTENCES[f"{_key}-title"] = f"Creative Commons {_name} {_version} <International|Unported|Generic|> Public License"
        RULES.append((_key, (f"{_key}-title",)))

RULES += [(name, (f"{name}-line",)) for name in NAMES]

# What may stand before the name of a licence in a notice, and after it.
NOTICE = r"(?:(?:\S+\s){1,12}?(?:is|are)\s)?(?:(?:dual|double|also|made)\s)?(?:licensed|released|distributed|published|available|provided)\sunder\s(?:(?:the\sterms\sof|either|both)\s)*"
ARTICLE, BETWEEN, AFTER = r"(?:(?:the|an?)\s)?", r"(?:and|or)\s", r"(?:license\s|licenses\s)?(?:(?:see|at your option|which)\s(?:\S+\s){0,25}?)?"
# A sentence starts at a mark, or after the numbering there, and ends with one.
START, END = r"(?<![^\n])(?:(?:[0-9]+|[a-z]|[ivx]+)\s)?", r"(?<=\n)"
# Every known sentence holds one of these.
HINTS = ("licens", "licenc", "permission", "redistribut", "advertising", "unencumbered", "cc0", " under", "\nunder")
SPDX = r"(?i)SPDX-License-Identifier:\s*(\(*[a-z0-9][\w.+-]*\)*(?:[\x20\t]+(?:AND|OR|WITH)[\x20\t]+\(*[a-z0-9][\w.+-]*\)*)*)"


def pattern(wording: str) -> str:
    """Regular expression of a wording in a stream of words."""
    signs = {"<": "(?:", ">": ")", "|": "|", "*": r"(?:\S+\s){0,25}?"}
    return "".join(signs.get(w, w + r"\s") for w in re.findall(r"[<>|*]|[a-z0-9]+", wording.lower()))


def word_stream(text: Column) -> Column:
    """Lower-case words, each followed by a space, or by a line feed where a
    sentence or line ends. Signs and words that begin comment lines go."""
    text = F.regexp_replace(F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), r"(?<=[0-9])\+", " or later")
    text = F.regexp_replace(F.concat(text, F.lit("\n")), r"[.;:!?]['\")\]\u201d\u2019]*(?=\s)|[\u3002\uff01\uff1f\uff1b\uff1a]", "\n")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(text, r"(?:^|\s*\n)\s*(?:(?:rem|dnl)\s+)*", "\n")


def known_sentences(text: Column) -> Column:
    """Identifiers of a text's licence sentences, in order, and then of the
    licences in its SPDX lines."""
    wordings = [(k, pattern(w)) for k, v in SENTENCES.items() for w in (v, *VARIANTS.get(k, ()))]
    names = {k: pattern(v) for k, v in NAMES.items()}
    name = ARTICLE + "(?:" + "|".join(names.values()) + ")(?:license\\s)?"
    notice = f"{NOTICE}{name}(?:{BETWEEN}{name})*{AFTER}"
    longest_first = sorted((p for _, p in wordings), key=len, reverse=True)
    found = F.regexp_extract_all(word_stream(text), F.lit(f"{START}(?:{'|'.join(longest_first)}|{notice}){END}"), F.lit(0))

    def identified(s: Column) -> Column:
        whole = F.coalesce(*[F.when(s.rlike(rf"^{START}(?:{p})\z"), F.array(F.lit(k))) for k, p in wordings])
        named = [
            F.when(s.rlike(rf"\s(?:under|of|either|both|the|an?|and|or)\s{p}(?:license\s)?(?:{BETWEEN}(?!later|any|newer|at)|{AFTER}\z)"), F.lit(f"{k}-line"))
            for k, p in names.items()
        ]
        return F.coalesce(whole, F.array_compact(F.array(*named)))

    return F.concat(F.flatten(F.transform(found, identified)), spdx_licences(text))


def spdx_licences(text: Column) -> Column:
    """Licences that a text's SPDX lines name, each as "spdx:" and its
    identifier. Exceptions are left out, and old GNU identifiers are replaced."""
    listed = {name.lower(): name for name, _ in RULES}
    canonical = F.create_map(*[F.lit(x) for pair in listed.items() for x in pair])

    def named(expression: Column) -> Column:
        bare = F.regexp_replace(expression, r"(?i)\s+WITH\s+\(*[\w.+-]+|[()]", "")
        return F.split(bare, r"(?i)\s+(?:AND|OR)\s+")

    def current(name: Column) -> Column:
        name = F.regexp_replace(name, r"(?i)^([AL]?GPL-[0-9.]+)\+$", "$1-or-later")
        name = F.regexp_replace(name, r"(?i)^([AL]?GPL-[0-9.]+)$", "$1-only")
        return F.concat(F.lit("spdx:"), F.coalesce(F.try_element_at(canonical, F.lower(name)), name))

    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)), named))
    return F.transform(F.filter(names, lambda n: ~F.upper(n).isin("NONE", "NOASSERTION")), current)


def licences(known: Column) -> Column:
    """Licences whose rules match the identifiers: a sorted array without repeats."""
    rules: dict[str, str] = {}
    for name, rule in RULES:
        rules.setdefault("," + ",,".join(rule) + ",", name)
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    row = F.concat(F.lit(","), F.array_join(known, ",,"), F.lit(","))
    used = F.regexp_extract_all(row, F.lit("|".join(map(re.escape, rules))), F.lit(0))
    spdx = F.transform(F.filter(known, lambda k: k.startswith("spdx:")), lambda k: F.substring(k, 6, 1000))
    return F.array_sort(F.array_distinct(F.concat(F.transform(used, lambda r: F.element_at(by_rule, r)), spdx)))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, sentence_ids and licences. Null and empty
    texts have none; other columns are ignored."""
    none, text = F.array().cast("array<string>"), F.col(text_col)
    lower = F.lower(text)
    hinted = F.lit(False)
    for hint in HINTS:
        hinted |= lower.contains(hint)
    known = docs.select(F.col(id_col), F.when(hinted, known_sentences(text)).otherwise(none).alias("sentence_ids"))
    return known.withColumn("licences", F.when(F.size("sentence_ids") > 0, licences(F.col("sentence_ids"))).otherwise(none))
