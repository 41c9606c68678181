"""Signature rules for licences, as regular expressions on normalised words.

The text that the rules see is in lower case, with one space between words and no
punctuation: ``Apache License, Version 2.0`` reads ``apache license version 2 0``.
Every rule has a keyword, which must occur for its expression to be tried, and a
priority; 0 is the strongest.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool = False


# Phrases that are always reported, whatever else covers them.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

_CC = r"creative commons attribution"
_CC_END = r"(?: (?:unported|international))?(?: (?:public )?licen[sc]e)?"
_NC, _ND, _SA = r"non ?commercial", r"no ?deriv(?:ative)?s", r"share ?alike"
# What the names of other versions and countries' editions are made of.
_CC_WORDS = (r"(?: (?:attribution|non|commercial|noncommercial|share|alike|sharealike|no|derivs|derivatives|derivative|"
             r"works|noderivs|noderivatives|\d|generic|unported|international|public)){1,14}")

# Label, keyword that each spelling of the name holds, name as people write it, SPDX identifier as words.
LICENCES = [
    ("afl-3.0", "academic free", r"academic free licen[sc]e(?: v(?:ersion)?)?(?: ?3(?: 0)?)?", r"afl 3 0"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: v(?:ersion)?)? ?3(?: 0)?", r"agpl 3 0(?: only| or later)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", r"agpl 1 0(?: only| or later)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[sc]e(?: v(?:ersion)?)? ?1 1", r"apache 1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?", r"apache 2 0"),
    ("apsl-2.0", "apple public", r"apple public source licen[sc]e(?: v(?:ersion)?)?(?: ?2(?: 0)?)?", r"apsl 2 0"),
    ("artistic-1.0", "artistic", r"artistic licen[sc]e(?: v(?:ersion)?)? ?1(?: 0)?", r"artistic 1 0(?: perl)?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?", r"artistic 2 0"),
    ("beerware", "beer", r"beer ?ware licen[sc]e", r"beerware"),
    ("bittorrent-1.1", "bittorrent", r"bittorrent open source licen[sc]e", r"bittorrent 1 [01]"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model licen[sc]e", r"blueoak 1 0 0"),
    ("bsd-0-clause", "bsd", r"(?:zero clause|0 clause) bsd(?: licen[sc]e)?", r"0bsd"),
    ("bsd-1-clause", "bsd", r"(?:bsd (?:1|one) clause|(?:1|one) clause bsd)(?: licen[sc]e)?", r"bsd 1 clause"),
    ("bsd-2-clause", "bsd", r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|revised|modified) bsd)(?: licen[sc]e)?", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[sc]e)?", r"bsd 4 clause"),
    ("bsd", "licen", r"(?:berkeley software distribution|bsd(?: style)?) licen[sc]e", r"bsd"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?: v(?:ersion)?)?(?: ?1 0)?", r"bsl 1 0"),
    ("busl-1.1", "business source", r"business source licen[sc]e(?: v(?:ersion)?)?(?: ?1 1)?", r"busl 1 1"),
    ("catosl-1.1", "computer associates", r"computer associates trusted open source licen[sc]e", r"catosl 1 1"),
    ("cc-by-3.0", "creative commons", rf"{_CC} 3 0{_CC_END}", r"cc by 3 0"),
    ("cc-by-4.0", "creative commons", rf"{_CC} 4 0{_CC_END}", r"cc by 4 0"),
    ("cc-by-nc-4.0", "creative commons", rf"{_CC} {_NC} 4 0{_CC_END}", r"cc by nc 4 0"),
    ("cc-by-nc-nd-4.0", "creative commons", rf"{_CC} {_NC} {_ND} 4 0{_CC_END}", r"cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "creative commons", rf"{_CC} {_NC} {_SA} 4 0{_CC_END}", r"cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "creative commons", rf"{_CC} {_ND} 4 0{_CC_END}", r"cc by nd 4 0"),
    ("cc-by-sa-3.0", "creative commons", rf"{_CC} {_SA} 3 0{_CC_END}", r"cc by sa 3 0"),
    ("cc-by-sa-4.0", "creative commons", rf"{_CC} {_SA} 4 0{_CC_END}", r"cc by sa 4 0"),
    ("cc", "creative commons", rf"creative commons(?:{_CC_WORDS}|(?: attribution)?(?: \w+){{0,3}}) licen[sc]e", r"cc by"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?", r"cc0 1 0"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e(?: v(?:ersion)?)?(?: ?1 [01])?", r"cddl 1 [01]"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? licen[sc]e(?: agreement)?", r"cecill 2 [01]"),
    ("cpal-1.0", "common public attribution", r"common public attribution licen[sc]e(?: v(?:ersion)?)?(?: ?1 0)?", r"cpal 1 0"),
    ("cpl-1.0", "common public", r"common public licen[sc]e(?: v(?:ersion)?)?(?: ?1 0)?", r"cpl 1 0"),
    ("ecl-2.0", "educational community", r"educational community licen[sc]e(?: v(?:ersion)?)?(?: ?2 0)?", r"ecl 2 0"),
    ("efl-2.0", "eiffel", r"eiffel forum licen[sc]e(?: v(?:ersion)?)?(?: ?2)?", r"efl 2 0"),
    ("elastic-2.0", "elastic", r"elastic licen[sc]e(?: v(?:ersion)?)?(?: ?2(?: 0)?)?", r"elastic 2 0"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e(?: v(?:ersion)?)? ?1(?: 0)?", r"epl 1 0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?", r"epl 2 0"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e(?: v(?:ersion)?)?(?: ?1 [12])?", r"eupl 1 [12]"),
    ("fair", "fair license", r"fair license", r"fair"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation licen[sc]e(?: v(?:ersion)?)?(?: ?1 [123])?", r"gfdl 1 [123](?: only| or later)?"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public licen[sc]e(?: v(?:ersion)?)? ?1(?: 0)?", r"gpl 1 0(?: only| or later)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[sc]e(?: v(?:ersion)?)? ?3(?: 0)?", r"gpl 3 0(?: only| or later)?"),
    ("gpl-any", "general public", r"gnu general public licen[sc]e", r"gpl"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer", r"hpnd"),
    ("icu", "icu license", r"icu license", r"icu"),
    ("ijg", "independent jpeg", r"independent jpeg group licen[sc]e", r"ijg"),
    ("ipl-1.0", "ibm public", r"ibm public licen[sc]e(?: v(?:ersion)?)?(?: ?1 0)?", r"ipl 1 0"),
    ("isc", "licen", r"(?:isc|internet systems consortium) licen[sc]e", r"isc"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public licen[sc]e(?: v(?:ersion)?)?(?: ?2(?: 0)?)?", r"lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: v(?:ersion)?)? ?2 1", r"lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[sc]e(?: v(?:ersion)?)? ?3(?: 0)?", r"lgpl 3 0(?: only| or later)?"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[sc]e", r"lgpl"),
    ("libpng", "libpng", r"libpng licen[sc]e", r"libpng(?: 2 0)?"),
    ("lppl-1.3c", "latex project", r"latex project public licen[sc]e(?: v(?:ersion)?)?(?: ?1 3c?)?", r"lppl 1 3c"),
    ("lpl-1.02", "lucent", r"lucent public licen[sc]e(?: v(?:ersion)?)?(?: ?1 02)?", r"lpl 1 02"),
    ("miros", "miros", r"miros licen[sc]e", r"miros"),
    ("mit-0", "no attribution", r"mit no attribution(?: licen[sc]e)?", r"mit 0"),
    ("mit-notice", "mit", r"mit licen[sc]e(?: mit)?", r"mit"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e(?: v(?:ersion)?)? ?1 1", r"mpl 1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?: v(?:ersion)?)? ?2(?: 0)?", r"mpl 2 0"),
    ("ms-pl", "microsoft public", r"microsoft public licen[sc]e", r"ms pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[sc]e", r"ms rl"),
    ("mulanpsl-2.0", "mulan", r"mulan permissive software licen[sc]e(?: v(?:ersion)?)?(?: ?2)?", r"mulanpsl 2 0"),
    ("nasa-1.3", "nasa open", r"nasa open source agreement(?: v(?:ersion)?)?(?: ?1 3)?", r"nasa 1 3"),
    ("ncsa", "illinois", r"university of illinois ncsa open source licen[sc]e", r"ncsa"),
    ("npl-1.1", "netscape", r"netscape public licen[sc]e(?: v(?:ersion)?)?(?: ?1 1)?", r"npl 1 1"),
    ("odbl-1.0", "open database", r"open database licen[sc]e(?: v(?:ersion)?)?(?: ?1 0)?", r"odbl 1 0"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution licen[sc]e(?: v(?:ersion)?)?(?: ?1 0)?", r"odc by 1 0"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e(?: v(?:ersion)?)?(?: ?1 1)?", r"ofl 1 1"),
    ("openssl", "openssl", r"openssl licen[sc]e", r"openssl"),
    ("osl-3.0", "open software", r"open software licen[sc]e(?: v(?:ersion)?)?(?: ?3(?: 0)?)?", r"osl 3 0"),
    ("php-3.01", "php license", r"php license(?: v(?:ersion)?)?(?: ?3 01)?", r"php 3 01"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", r"postgresql"),
    ("psf-2.0", "python software", r"python software foundation licen[sc]e(?: v(?:ersion)?)?(?: ?2)?", r"(?:psf|python) 2 0"),
    ("qpl-1.0", "q public", r"q public licen[sc]e(?: v(?:ersion)?)?(?: ?1 0)?", r"qpl 1 0"),
    ("rpl-1.5", "reciprocal public", r"reciprocal public licen[sc]e(?: v(?:ersion)?)?(?: ?1 5)?", r"rpl 1 5"),
    ("ruby", "ruby license", r"ruby license", r"ruby"),
    ("sspl-1.0", "server side", r"server side public licen[sc]e(?: v(?:ersion)?)?(?: ?1)?", r"sspl 1 0"),
    ("unicode-3.0", "unicode license", r"unicode license(?: v(?:ersion)?)?(?: ?3)?", r"unicode 3 0"),
    ("unlicense", "unlicense", r"unlicense", r"unlicense"),
    ("upl-1.0", "universal permissive", r"universal permissive licen[sc]e(?: v(?:ersion)?)?(?: ?1 0)?", r"upl 1 0"),
    ("vim", "vim license", r"vim license", r"vim"),
    ("w3c", "w3c software", r"w3c software (?:notice and|and document) licen[sc]e", r"w3c"),
    ("wtfpl", "do what the", r"do what the \w+ you want to public licen[sc]e", r"wtfpl"),
    ("x11", "x11 license", r"x11 license", r"x11"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", r"zlib"),
    ("zpl-2.1", "zope", r"zope public licen[sc]e(?: v(?:ersion)?)?(?: ?2 1)?", r"zpl 2 1"),
]

# Sentences of licence texts and of headers that name no licence by its title.
SENTENCES = [
    ("mit-text", "obtaining a copy", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc-text", "for any purpose with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd-text", "source and binary forms", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause-text", "endorse or promote", r"neither the name of (?:\w+ ){1,12}may be used to endorse or promote products"),
    ("bsd-4-clause-text", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0-text", "compliance with the license", r"you may not use this file except in compliance with the license"),
    ("gpl-text", "redistribute it and or modify", r"you can redistribute it and or modify it under the terms of the gnu (?:\w+ ){0,2}general public license"),
    ("mpl-2.0-text", "source code form is subject", r"this source code form is subject to the terms of the mozilla public license"),
    ("zlib-text", "as is without any express", r"this software is provided as is without any express or implied warranty"),
    ("boost-text", "machine executable object code", r"machine executable object code generated by a source language processor"),
    ("unlicense-text", "released into the public domain", r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
    ("warranty-disclaimer", "without warrant", r"without warrant(?:y|ies)(?: or conditions)? of any kind"),
    ("no-liability", "liable", r"in no event shall the (?:authors?|copyright holders?|contributors?)(?: \w+){0,6} be liable"),
    ("all-rights-reserved", "all rights reserved", r"all rights reserved"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("copyright-notice", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
]

# A document holds none of the rules' keywords unless it holds one of these stems.
STEMS = ["licen", "spdx", "copyright", "public domain", "permission", "redistribut", "warrant",
         "reserved", "proprietary", "creative commons", "cc0", "bsd", "source code form",
         "liable", "advertising materials", "endorse or promote", "machine", "mit no attribution",
         "nasa open source"]

_NOTICE = r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?"


def rules() -> list[Rule]:
    """All rules, strongest first: declared identifiers, notices, licence texts, bare names."""
    out = [Rule(label, "spdx", rf"spdx licen[sc]e identifier {spdx}", 0, 1.0) for label, _, _, spdx in LICENCES]
    out += [Rule(label, keyword, _NOTICE + name, 1, 0.95) for label, keyword, name, _ in LICENCES]
    out += [Rule(label, keyword, pattern, 2, 0.9 if label.endswith("text") else 0.5)
            for label, keyword, pattern in SENTENCES]
    out += [Rule(label, keyword, name, 3, 0.7) for label, keyword, name, _ in LICENCES]
    return out + [Rule(label, phrase, phrase, 4, 0.6, True) for label, phrase in PHRASES]
