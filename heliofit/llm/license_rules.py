"""Detection rules for license names, identifiers, URLs and well-known wording.

Patterns are matched against a text's words, lower-cased and joined by single spaces. So "GPL-2.0+"
becomes "gpl 2 0", and a URL becomes "creativecommons org licenses by sa 4 0". A match always starts
and ends at a word boundary. Patterns may use these macros:

- ``{v}`` for an optional version prefix: "version ", "v", "v " or "ver ";
- ``{lic}`` for "license" or "licence";
- ``{gap}`` for up to four arbitrary words.

Each entry is a (label, keywords, pattern) tuple. Every match must contain at least one keyword.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

_PATTERN_MACROS = {
    "{v}": "(?:version |ver |v ?)?",
    "{lic}": "licen[cs]e",
    "{gap}": "(?:[^ ]+ ){0,4}",
}
_LICENSE_KEYWORDS = "license licence"


class Rule(NamedTuple):
    """A license detection rule. When two matches overlap, the higher ``priority`` takes precedence.

    Attributes:
        confidence: how strongly a match indicates that the text is under this license.
        pinned: whether a match is always kept, regardless of overlapping matches.
    """

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    pinned: bool = False


def make_rules(
    entries: Iterable[tuple[str, str, str]],
    priority: int,
    confidence: float,
    pinned: bool = False,
) -> list[Rule]:
    """Build rules of equal priority from (label, space-separated keywords, pattern) entries."""
    rules = []
    for label, keywords, pattern in entries:
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        rules.append(
            Rule(label, tuple(keywords.split()), pattern, priority, confidence, pinned)
        )
    return rules


# Phrases that are always reported, even when another match overlaps them.
_CORE_PHRASES = [
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
]

# Wording from license texts and standard headers.
_LICENSE_TEXT_PHRASES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mit", "substantial", "shall be included in all copies or substantial portions"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "boost-1",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("0bsd", "hereby", "for any purpose with or without fee is hereby granted"),
    (
        "hpnd",
        "hereby",
        "documentation for any purpose and without fee is hereby granted",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "apache-2",
        "compliance",
        "may not use this file except in compliance with the {lic}",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2",
        "incompatible",
        "this source code form is incompatible with secondary licenses",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("public-domain-mark", "restrictions", "free of known (?:copyright )?restrictions"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("perl", "perl", "under the same terms as (?:the )?perl(?: 5)?"),
    ("ruby", "ruby", "under the same terms as ruby"),
    ("commons-clause", "commons", "commons clause(?: {lic})? condition"),
    (
        "us-government-work",
        "government",
        "is a work of the (?:u s|us|united states) government",
    ),
]

# Names, identifiers and URLs that specify a version.
_VERSIONS = [
    ("apache-2", "apache", "apache (?:software )?(?:{lic} )?{v}2 0"),
    ("apache-2", "apache", "apache (?:software )?{lic} {v}2"),
    ("apache-2", "apache apache2", "apache ?2 {lic}"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-2", "asl", "asl {v}2 0"),
    ("apache-1.1", "apache", "apache (?:software )?(?:{lic} )?{v}1 1"),
    ("apache-1", "apache", "apache (?:software )?{lic} {v}1 0"),
    ("gpl-1", "general", "gnu general public {lic} {v}1"),
    ("gpl-2", "general", "general public {lic} (?:gpl )?{v}2"),
    ("gpl-3", "general", "general public {lic} (?:gpl )?{v}3"),
    ("gpl-2", "gnu", "version 2 of the gnu general public {lic}"),
    ("gpl-3", "gnu", "version 3 of the gnu general public {lic}"),
    (
        "gpl-2",
        "gnu",
        "gnu general public {lic} as published by {gap}(?:either )?version 2",
    ),
    (
        "gpl-3",
        "gnu",
        "gnu general public {lic} as published by {gap}(?:either )?version 3",
    ),
    ("gpl-1", "gpl gplv1", "gpl {v}1 0|gplv1"),
    ("gpl-2", "gpl gpl2 gplv2", "gpl {v}2|gplv?2"),
    ("gpl-3", "gpl gpl3 gplv3", "gpl {v}3|gplv?3"),
    ("lgpl-2", "lesser library", "(?:lesser|library) general public {lic} {v}2"),
    ("lgpl-2.1", "lesser", "lesser general public {lic} (?:lgpl )?{v}2 1"),
    ("lgpl-3", "lesser", "lesser general public {lic} (?:lgpl )?{v}3"),
    (
        "lgpl-2.1",
        "lesser",
        "lesser general public {lic} as published by {gap}either version 2 1",
    ),
    (
        "lgpl-3",
        "lesser",
        "lesser general public {lic} as published by {gap}either version 3",
    ),
    ("lgpl-2", "lgpl lgpl2 lgplv2", "lgpl {v}2|lgplv?2"),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", "lgpl {v}2 1|lgplv?2 1"),
    ("lgpl-3", "lgpl lgpl3 lgplv3", "lgpl {v}3|lgplv?3"),
    ("agpl-1", "affero", "affero general public {lic} {v}1"),
    ("agpl-3", "affero", "affero (?:general public {lic}|gpl) (?:agpl )?{v}3"),
    (
        "agpl-3",
        "affero",
        "affero general public {lic} as published by {gap}(?:either )?version 3",
    ),
    ("agpl-3", "agpl agpl3 agplv3", "agpl {v}3|agplv?3"),
    ("gfdl-1.1", "gfdl documentation", "(?:gfdl|free documentation {lic}) {v}1 1"),
    ("gfdl-1.2", "gfdl documentation", "(?:gfdl|free documentation {lic}) {v}1 2"),
    ("gfdl-1.3", "gfdl documentation", "(?:gfdl|free documentation {lic}) {v}1 3"),
    ("mpl-1", "mpl mozilla", "(?:mpl|mozilla public {lic}) {v}1 0"),
    ("mpl-1.1", "mpl mozilla", "(?:mpl|mozilla public {lic}) {v}1 1"),
    ("mpl-2", "mpl mozilla", "(?:mpl|mozilla public {lic}) {v}2"),
    ("mpl-2", "mpl2 mplv2", "mplv?2"),
    ("epl-1", "epl eclipse", "(?:epl|eclipse public {lic}) {v}1 0"),
    ("epl-1", "epl", "eclipse org legal epl v10"),
    ("epl-2", "epl eclipse", "(?:epl|eclipse public {lic}) {v}2 0"),
    ("cpl-1", "cpl common", "(?:cpl|common public {lic}) {v}1 0"),
    (
        "cddl-1",
        "cddl distribution",
        "(?:cddl|development and distribution {lic}) {v}1 0",
    ),
    (
        "cddl-1.1",
        "cddl distribution",
        "(?:cddl|development and distribution {lic}) {v}1 1",
    ),
    ("eupl-1.1", "eupl european", "(?:eupl|european union public {lic}) {v}1 1"),
    ("eupl-1.2", "eupl european", "(?:eupl|european union public {lic}) {v}1 2"),
    ("bsd-1-clause", "bsd", "bsd (?:1|one) clause|(?:1|one) clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", "(?:simplified bsd|freebsd) {lic}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd {lic}"),
    ("bsd-3-clause-clear", "bsd", "bsd 3 clause clear|clear bsd {lic}"),
    ("bsd-4-clause", "bsd", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("bsd-4-clause", "bsd", "(?:original|old) bsd {lic}"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("mit-0", "mit", "mit no attribution|mit 0 {lic}|identifier mit 0"),
    ("artistic-1", "artistic", "artistic (?:{lic} )?{v}1 0"),
    ("artistic-2", "artistic", "artistic (?:{lic} )?{v}2 0"),
    ("afl-2.1", "afl academic", "(?:afl|academic free {lic}) {v}2 1"),
    ("afl-3", "afl academic", "(?:afl|academic free {lic}) {v}3 0"),
    ("osl-2.1", "osl software", "(?:osl|open software {lic}) {v}2 1"),
    ("osl-3", "osl software", "(?:osl|open software {lic}) {v}3 0"),
    ("ecl-2", "ecl educational", "(?:ecl|educational community {lic}) {v}2 0"),
    ("boost-1", "bsl boost", "bsl 1 0|boost software {lic}"),
    ("boost-1", "boost", "boost org license 1 0"),
    ("busl-1.1", "busl business", "(?:busl|business source {lic}) {v}1 1"),
    ("sspl-1", "sspl server", "(?:sspl|server side public {lic}) {v}1"),
    ("elastic-2", "elastic elv2", "elastic {lic} {v}2|elv2"),
    ("ofl-1.1", "ofl font", "(?:ofl|open font {lic}) {v}1 1"),
    ("lppl-1.3", "lppl latex", "(?:lppl|latex project public {lic}) {v}1 3[abc]?"),
    ("php-3", "php", "php {lic} {v}3|version 3 01? of the php {lic}"),
    ("psf-2", "psf python", "(?:psf|python software foundation {lic}) {v}2"),
    ("zpl-2", "zpl zope", "(?:zpl|zope public {lic}) {v}2"),
    ("apsl-2", "apsl apple", "(?:apsl|apple public source {lic}) {v}2"),
    ("upl-1", "upl permissive", "upl 1 0|universal permissive {lic}"),
    ("cecill-2", "cecill", "cecill {v}2"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("mulan-psl-2", "mulan mulanpsl", "mulan ?psl {v}2"),
    ("blue-oak-1", "blueoak oak", "blueoak 1 0|blue oak model {lic}"),
    ("odbl-1", "odbl database", "(?:odbl|open database {lic}) {v}1 0"),
    (
        "cdla-permissive",
        "cdla agreement",
        "(?:cdla|community data {lic} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla agreement",
        "(?:cdla|community data {lic} agreement) sharing",
    ),
    ("ogl-uk-2", "ogl government", "(?:ogl uk|open government {lic}) {v}2"),
    ("ogl-uk-3", "ogl government", "(?:ogl uk|open government {lic}) {v}3"),
    ("ogl-canada", "canada", "(?:ogl|open government {lic}) canada"),
    ("etalab-2", "etalab ouverte", "(?:etalab|licence ouverte) {v}2 0"),
    (
        "dl-de-by-2",
        "dl datenlizenz",
        "dl de by 2 0|datenlizenz deutschland {gap}namensnennung",
    ),
    ("dl-de-zero-2", "zero", "dl de zero 2 0|datenlizenz deutschland {gap}zero"),
    ("cc0", "cc0", "cc0 {v}1 0"),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero"),
    ("public-domain-mark", "publicdomain", "creativecommons org publicdomain mark"),
    ("cc-by-2", "cc creativecommons", "(?:cc|creativecommons org licenses) by 2 [05]"),
    ("cc-by-3", "cc creativecommons", "(?:cc|creativecommons org licenses) by 3 0"),
    ("cc-by-4", "cc creativecommons", "(?:cc|creativecommons org licenses) by 4 0"),
    ("cc-by-sa-2", "sa", "(?:cc|licenses) by sa 2 [05]"),
    ("cc-by-sa-3", "sa", "(?:cc|licenses) by sa 3 0"),
    ("cc-by-sa-4", "sa", "(?:cc|licenses) by sa 4 0"),
    (
        "cc-by-nd-3",
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by nd 3 0",
    ),
    (
        "cc-by-nd-4",
        "cc creativecommons",
        "(?:cc|creativecommons org licenses) by nd 4 0",
    ),
    ("cc-by-nc-2", "nc", "(?:cc|licenses) by nc 2 [05]"),
    ("cc-by-nc-3", "nc", "(?:cc|licenses) by nc 3 0"),
    ("cc-by-nc-4", "nc", "(?:cc|licenses) by nc 4 0"),
    ("cc-by-nc-sa-2", "nc", "(?:cc|licenses) by nc sa 2 [05]"),
    ("cc-by-nc-sa-3", "nc", "(?:cc|licenses) by nc sa 3 0"),
    ("cc-by-nc-sa-4", "nc", "(?:cc|licenses) by nc sa 4 0"),
    ("cc-by-nc-nd-2", "nc", "(?:cc|licenses) by nc nd 2 [05]"),
    ("cc-by-nc-nd-3", "nc", "(?:cc|licenses) by nc nd 3 0"),
    ("cc-by-nc-nd-4", "nc", "(?:cc|licenses) by nc nd 4 0"),
    ("cc-by-3", "attribution", "commons attribution (?:{lic} )?3 0"),
    ("cc-by-4", "attribution", "commons attribution (?:{lic} )?4 0"),
    ("cc-by-sa-3", "attribution", "attribution share ?alike (?:{lic} )?3 0"),
    ("cc-by-sa-4", "attribution", "attribution share ?alike (?:{lic} )?4 0"),
    ("cc-by-nd-3", "attribution", "attribution no ?deriv(?:s|atives|ative works) 3 0"),
    ("cc-by-nd-4", "attribution", "attribution no ?deriv(?:s|atives) 4 0"),
    ("cc-by-nc-3", "attribution", "attribution non ?commercial 3 0"),
    ("cc-by-nc-4", "attribution", "attribution non ?commercial 4 0"),
    ("cc-by-nc-sa-3", "attribution", "attribution non ?commercial share ?alike 3 0"),
    ("cc-by-nc-sa-4", "attribution", "attribution non ?commercial share ?alike 4 0"),
    (
        "cc-by-nc-nd-3",
        "attribution",
        "attribution non ?commercial no ?deriv(?:s|atives) 3 0",
    ),
    (
        "cc-by-nc-nd-4",
        "attribution",
        "attribution non ?commercial no ?deriv(?:s|atives) 4 0",
    ),
]

# Names without a version.
_NAMES = [
    ("mit", "mit expat", "(?:mit|expat) (?:style )?{lic}d?"),
    ("mit", "mit", "{lic} (?:identifier )?mit"),
    ("mit", "mit", "opensource org licenses mit"),
    ("mit", "lizenz licencia", "der mit lizenz|licencia mit"),
    ("x11", "x11", "x11 {lic}"),
    ("isc", "isc", "isc {lic}|{lic} (?:identifier )?isc"),
    ("bsd", "bsd", "bsd (?:style |like )?{lic}d?"),
    ("apache", "apache", "apache (?:software )?{lic}d?"),
    ("apache", "apache", "apache lizenz|licen(?:ce|cia) apache"),
    ("gpl", "general", "general public {lic}"),
    ("gpl", "gpl", "gnu gpl|gpl {lic}d?|under (?:the )?gpl"),
    ("gpl", "gpl", "gnu org (?:licenses|copyleft) gpl"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("lgpl", "lesser library", "(?:lesser|library) general public {lic}"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "affero", "affero (?:general public {lic}|gpl(?: {lic})?)"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gnu gfdl", "gnu free documentation {lic}|gnu fdl|gfdl"),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    ("mpl", "mozilla", "mozilla public {lic}"),
    ("npl", "netscape", "netscape public {lic}"),
    ("epl", "eclipse", "eclipse public {lic}"),
    ("edl", "eclipse", "eclipse distribution {lic}"),
    ("cddl", "distribution", "common development and distribution {lic}"),
    ("cpal", "attribution", "common public attribution {lic}"),
    ("ipl", "ibm", "ibm public {lic}"),
    ("eupl", "eupl european", "eupl|european union public {lic}"),
    ("cecill", "cecill", "cecill {lic}|licence cecill"),
    ("artistic", "artistic", "(?:perl|clarified|under the) artistic {lic}"),
    ("afl", "academic", "academic free {lic}"),
    ("osl", "software", "open software {lic}"),
    ("ms-pl", "microsoft pl", "microsoft public {lic}|ms pl {lic}"),
    ("ms-rl", "microsoft rl", "microsoft reciprocal {lic}|ms rl {lic}"),
    ("ncsa", "ncsa", "ncsa (?:open source )?{lic}"),
    ("zlib", "zlib", "zlib (?:libpng )?{lic}|{lic} identifier zlib"),
    ("openssl", "openssl ssleay", "(?:openssl|ssleay) {lic}"),
    ("openldap", "openldap", "openldap public {lic}"),
    ("postgresql", "postgresql", "postgresql {lic}"),
    ("psf", "psf python", "(?:psf|python software foundation) {lic}"),
    ("ruby", "ruby", "ruby (?:s )?{lic}"),
    ("vim", "vim", "vim {lic}"),
    ("w3c", "w3c", "w3c (?:software|document) (?:and document )?(?:notice and )?{lic}"),
    ("unicode", "unicode", "unicode (?:inc )?{lic}"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?{lic}"),
    ("qpl", _LICENSE_KEYWORDS, "q public {lic}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("lppl", "latex", "latex project public {lic}"),
    ("ofl", "font", "open font {lic}"),
    ("cern-ohl", "cern", "cern (?:ohl|open hardware {lic})"),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", "beer ?ware {lic}"),
    ("hippocratic", "hippocratic", "hippocratic {lic}"),
    ("busl", "business", "business source {lic}"),
    ("sspl", "server", "server side public {lic}"),
    ("fsl", "functional", "functional source {lic}"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("open-rail", "openrail rail", "openrail|open rail m"),
    ("odbl", "odbl database", "odbl|open database {lic}"),
    ("odc-by", "odc attribution", "odc by|open data commons attribution {lic}"),
    ("pddl", "dedication", "public domain dedication and {lic}"),
    ("ogl", "government", "open government {lic}"),
    ("open-publication", "publication", "open publication {lic}"),
    ("free-art", "art", "free art {lic}|licence art libre"),
    ("cc0", "cc0 zero", "cc0|(?:cc|creative commons) zero"),
    ("cc-by", "cc", "cc by"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc-nd", "nc", "cc by nc nd"),
    ("cc-by", "commons", "creative commons (?:attribution|namensnennung|atribución)"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike"),
    (
        "cc-by-nd",
        "commons",
        "creative commons attribution no ?deriv(?:s|atives|ative works)",
    ),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial"),
    (
        "cc-by-nc-sa",
        "commons",
        "creative commons attribution non ?commercial share ?alike",
    ),
    (
        "cc-by-nc-nd",
        "commons",
        "creative commons attribution non ?commercial no ?deriv[a-z]{1,6}",
    ),
    (
        "cc-by-sa",
        "weitergabe",
        "creative commons namensnennung weitergabe unter gleichen",
    ),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "partage",
        "creative commons attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "creative commons attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-sa", "atribución", "creative commons atribución compartir ?igual"),
    ("cc-by-nc", "atribución", "creative commons atribución no ?comercial"),
    (
        "cc-by-nc-sa",
        "atribución",
        "creative commons atribución no ?comercial compartir ?igual",
    ),
]

# Rights notices that don't name a specific license.
_NOTICES = [
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "creative-commons",
        "commons",
        "creative commons {lic}|licen(?:ce|cia) creative commons",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) {gap}{gap}prohibited",
    ),
    ("proprietary", "reproduced", "no part of this {gap}may be reproduced"),
    ("eula", "agreement", "end user {lic} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for non ?commercial (?:use|purposes) only",
    ),
    ("no-redistribution", "redistributed", "may not be {gap}redistributed"),
    (
        "no-data-mining",
        "mining",
        "reserved including (?:those|rights) for text and data mining",
    ),
    ("crown-copyright", "crown", "crown copyright"),
]

RULES = [
    *make_rules(_CORE_PHRASES, priority=2, confidence=0.9, pinned=True),
    *make_rules(_LICENSE_TEXT_PHRASES, priority=4, confidence=1.0),
    *make_rules(_VERSIONS, priority=3, confidence=0.95),
    *make_rules(_NAMES, priority=2, confidence=0.8),
    *make_rules(_NOTICES, priority=1, confidence=0.6),
]
