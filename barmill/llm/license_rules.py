"""License detection rules: names, URLs, SPDX tags and distinctive phrases from license texts.

Patterns match whole words, ignoring ASCII case, after each run of ASCII punctuation and whitespace
is normalized to a single space: "GPL-2.0+" becomes "GPL 2 0". Every match of a pattern must contain
the rule's keyword as a whole word. Labels are lowercase SPDX identifiers or license family names.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Strength of the evidence a detection provides about a document's license."""

    HINT = 1
    NAME = 2
    EDITION = 3
    WORDING = 4
    TAG = 5


class LicenseRule(NamedTuple):
    """A regex rule that is evaluated only on texts containing its keyword."""

    label: str
    keyword: str
    pattern: str
    priority: int


def _rules_with_priority(
    priority: Priority, *rows: tuple[str, str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(LicenseRule(*row, priority) for row in rows)


_LICENSE = "licen[sc]e"
_VERSION = "(?:version |ver |v ?)?"
_GPL = f"(?<!lesser )(?<!library )(?<!affero )general public {_LICENSE}"
_BY_FSF = "as published by the free software foundation (?:either )?"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?any later version"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_SPDX = "spdx license identifier"

# Three literal phrases that every report counts, regardless of any overlapping detections.
BASE_RULES = _rules_with_priority(
    Priority.NAME,
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

# Weak signals that usage terms apply, without naming a specific license.
_HINTS = _rules_with_priority(
    Priority.HINT,
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "droits", "tous droits r[ée]serv[ée]s"),
    ("proprietary", "reservados", "todos (?:los derechos|os direitos) reservados"),
    ("proprietary", "riservati", "tutti i diritti (?:sono )?riservati"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        r"unauthori[sz]ed (?:copying|use)(?: \w+){0,8} prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|work) may be reproduced",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    ("non-commercial", "commercial", "for non commercial (?:use|purposes) only"),
    ("non-commercial", "commercial", "not for commercial use"),
    ("non-commercial", "noncommercial", "for noncommercial (?:use|purposes) only"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-text-mining",
        "mining",
        "text and data mining (?:is |rights )?(?:prohibited|reserved)",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
    ("gpl", "gpl", "(?:gnu|under the) gpl|gpl licen[sc]ed?"),
    ("lgpl", "lgpl", "(?:gnu|under the) lgpl|lgpl licen[sc]ed?"),
    ("agpl", "agpl", "(?:gnu|under the) agpl|agpl licen[sc]ed?"),
    ("bsd", "bsd", f"bsd (?:style|like) {_LICENSE}|bsd licen[sc]ed"),
    ("mit", "mit", f"mit (?:style|like) {_LICENSE}|mit licen[sc]ed"),
    ("apache", "apache", "apache licen[sc]ed"),
)

# License and license family names.
_NAMES = _rules_with_priority(
    Priority.NAME,
    ("mit", "mit", "mit licence|(?:sous|la) licen(?:ce|cia) mit|unter der mit lizenz"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("apache", "apache", f"apache (?:software {_LICENSE}|licence|lizenz)"),
    ("gpl", "general", "general public licence"),
    ("gpl", "publique", "licence publique g[ée]n[ée]rale gnu"),
    ("gpl", "licencia", "licencia p[úu]blica general (?:de )?gnu"),
    ("lgpl", "lesser", f"lesser (?:gnu )?general public {_LICENSE}"),
    ("lgpl", "library", f"library general public {_LICENSE}"),
    ("agpl", "affero", f"affero (?:gnu )?general public {_LICENSE}"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("bsd", "bsd", f"bsd {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "union", f"european union public {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|under the|terms of the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl", "business", f"business source {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("spl", "sun", f"sun public {_LICENSE}"),
    ("lpl", "lucent", f"lucent public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa open source {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("cecill", "cecill", f"cecill (?:free software )?{_LICENSE}|licence cecill"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "ware", f"beer ware {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:noncommercial|small business|shield|strict) {_LICENSE}",
    ),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("cc0", "cc0", "cc0"),
    ("cc0", "commons", "creative commons (?:zero|public domain dedication)"),
    ("cc-by", "cc", "cc by"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "commons", _CC),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen",
    ),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
)

# License names with a version or variant, and license URLs.
_VERSIONED_NAMES = _rules_with_priority(
    Priority.EDITION,
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION}2(?: 0)? {_LICENSE}|under (?:the )?apache 2 0",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit-0", "mit", "mit no attribution"),
    ("gpl-1.0", "general", f"{_GPL} (?:{_BY_FSF})?{_VERSION}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL} (?:{_BY_FSF})?{_VERSION}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL} (?:{_BY_FSF})?{_VERSION}3(?: 0)?"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-2.0-or-later", "later", f"{_GPL} (?:{_BY_FSF})?{_VERSION}2 {_OR_LATER}"),
    ("gpl-3.0-or-later", "later", f"{_GPL} (?:{_BY_FSF})?{_VERSION}3 {_OR_LATER}"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION}3(?: 0)?"),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION}2(?: 0)? or later"),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION}3(?: 0)? or later"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "lgpl-2.0",
        "library",
        f"library general public {_LICENSE} (?:{_BY_FSF})?{_VERSION}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser general public {_LICENSE} (?:{_BY_FSF})?{_VERSION}2 1",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser general public {_LICENSE} (?:{_BY_FSF})?{_VERSION}3(?: 0)?",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"lesser general public {_LICENSE} {_BY_FSF}{_VERSION}2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"lesser general public {_LICENSE} {_BY_FSF}{_VERSION}3 {_OR_LATER}",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "agpl-3.0",
        "affero",
        f"affero general public {_LICENSE} (?:{_BY_FSF})?{_VERSION}3(?: 0)?",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"affero general public {_LICENSE} {_BY_FSF}{_VERSION}3 {_OR_LATER}",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("gfdl-1.2", "documentation", f"free documentation {_LICENSE} {_VERSION}1 2"),
    ("gfdl-1.3", "documentation", f"free documentation {_LICENSE} {_VERSION}1 3"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd {_LICENSE}",
    ),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2 0"),
    (
        "epl-1.0",
        "eclipse",
        f"eclipse (?:public {_LICENSE} {_VERSION}1 0|org legal epl v10)",
    ),
    (
        "epl-2.0",
        "eclipse",
        f"eclipse (?:public {_LICENSE} {_VERSION}|org legal epl )2 0",
    ),
    ("cddl-1.0", "cddl", f"cddl {_VERSION}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION}1 1"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION}1 2"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2 0"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} (?:afl )?{_VERSION}3 0"),
    ("osl-3.0", "software", f"open software {_LICENSE} (?:osl )?{_VERSION}3 0"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("busl-1.1", "business", f"business source {_LICENSE} {_VERSION}1 1"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("ofl-1.1", "font", f"open font {_LICENSE} {_VERSION}1 1"),
    ("lppl-1.3c", "lppl", f"lppl {_VERSION}1 3c"),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} (?:zpl )?{_VERSION}2 1"),
    (
        "php-3.01",
        "php",
        f"version 3 01 of the php {_LICENSE}|php {_LICENSE} {_VERSION}3 01",
    ),
    ("ecl-2.0", "educational", f"educational community {_LICENSE} {_VERSION}2 0"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("odbl-1.0", "odbl", f"odbl {_VERSION}1 0"),
    ("ogl-uk-3.0", "government", f"open government licence {_VERSION}3(?: 0)?"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("unlicense", "unlicense", "unlicense org"),
    ("cc0-1.0", "cc0", "cc0 1 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cc-by-2.0", "cc", "cc by 2 0"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-sa-2.5", "cc", "cc by sa 2 5"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc-by-nd-4.0", "cc", "cc by nd 4 0"),
    ("cc-by-nc-3.0", "cc", "cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nc-sa-3.0", "cc", "cc by nc sa 3 0"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-3.0", "cc", "cc by nc nd 3 0"),
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0"),
    ("cc-by-3.0", "commons", f"{_CC} 3 0"),
    ("cc-by-4.0", "commons", f"{_CC} 4 0"),
    ("cc-by-sa-3.0", "commons", f"{_CC} {_SA} (?:{_LICENSE} )?3 0"),
    ("cc-by-sa-4.0", "commons", f"{_CC} {_SA} (?:{_LICENSE} )?4 0"),
    ("cc-by-nd-4.0", "commons", f"{_CC} {_ND} 4 0"),
    ("cc-by-nc-4.0", "commons", f"{_CC} {_NC} 4 0"),
    ("cc-by-nc-sa-4.0", "commons", f"{_CC} {_NC} {_SA} 4 0"),
    ("cc-by-nc-nd-4.0", "commons", f"{_CC} {_NC} {_ND} 4 0"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
)

# Distinctive phrases from license texts and standard headers.
_LICENSE_TEXTS = _rules_with_priority(
    Priority.WORDING,
    (
        "mit",
        "obtaining",
        "free of charge to any person obtaining a copy of this software",
    ),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl",
        "hereby",
        "hereby granted free of charge to any person obtaining a copy of the font",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of(?: \S+){1,20} be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright",
    ),
    (
        "artistic",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: itself| programming)",
    ),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("classpath-exception", "classpath", "subject to the classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
)

# Machine-readable SPDX-License-Identifier tags.
_SPDX_TAGS = _rules_with_priority(
    Priority.TAG,
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
)

LICENSE_RULES = (
    BASE_RULES + _SPDX_TAGS + _LICENSE_TEXTS + _VERSIONED_NAMES + _NAMES + _HINTS
)
