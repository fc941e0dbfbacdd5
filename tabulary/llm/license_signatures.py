"""License signatures, ordered from the most to the least reliable type of evidence.

Patterns are Java regular expressions over normalised text: lower-case words with one space between
them and no punctuation, so that "Apache-2.0" becomes "apache 2 0". They match whole words only.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A license detection rule. When detections overlap, the rule listed first has priority.

    Attributes:
        label: The license to report; None for a negation that only suppresses other detections.
        keywords: Prefilter; the pattern runs only on texts that contain one of these words.
        pattern: The regular expression to match against normalised text.
        confidence: Confidence that the license applies when the pattern matches.
        is_base: Whether its matches are counted and reported even when they are suppressed.
    """

    label: str | None
    keywords: list[str]
    pattern: str
    confidence: float
    is_base: bool = False


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |v ?)?"
_GRANT_VERB = "(?:licen[cs]ed|released|distributed|published|provided|available)"
_GRANTED_UNDER = f"{_GRANT_VERB} under (?:the terms of )?"
_FSF = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = (
    f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?(?:later|newer|higher)"
)
_GPL = f"(?:gnu )?general public {_LICENSE}(?: gpl)?{_FSF}"
_LGPL = f"(?:gnu )?(?:lesser|library) general public {_LICENSE}(?: lgpl)?{_FSF}"
_AGPL = f"(?:gnu )?affero general public {_LICENSE}(?: agpl)?{_FSF}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_SPDX = "spdx license identifier"
_CC_URL = "creativecommons org licenses"
_OSI_URL = "opensource org licenses?"
_GNU_URL = "gnu org (?:licenses|copyleft)(?: old licenses)?"

# Each entry is a label, its space-separated keywords and a pattern.
_NEGATIONS = (
    (
        None,
        "mit",
        f"(?:not|never|no longer) (?:{_GRANTED_UNDER}|under )(?:the )?mit(?: {_LICENSE})?",
    ),
    (
        None,
        "apache",
        f"(?:not|no longer) {_GRANTED_UNDER}(?:the )?apache {_LICENSE}(?: {_VERSION_PREFIX}2(?: 0)?)?",
    ),
    (
        None,
        "general",
        f"(?:not|no longer) {_GRANTED_UNDER}(?:the )?{_GPL}(?: {_VERSION_PREFIX}[123](?: 0)?)?",
    ),
    (
        None,
        "gpl",
        f"(?:not|no longer) {_GRANTED_UNDER}(?:the )?(?:gnu )?gpl(?: {_VERSION_PREFIX}[123](?: 0)?)?",
    ),
    (
        None,
        "gpl",
        f"(?:in)?compatible with (?:the )?(?:gnu )?gpl(?: {_VERSION_PREFIX}[123](?: 0)?)?",
    ),
    (None, "bsd", f"(?:not|no longer) {_GRANTED_UNDER}(?:the |a )?bsd {_LICENSE}"),
    (
        None,
        "domain",
        "(?:is |are )?(?:not|never)(?: yet)? (?:in|dedicated to) the public domain",
    ),
    (None, "domain", "(?:is |are )?in the public domain name system"),
)

_SPDX_IDENTIFIERS = (
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("apache-2", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("bsl-1", "spdx", f"{_SPDX} bsl 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("gpl-2", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("agpl-3", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("mpl-2", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2", "spdx", f"{_SPDX} epl 2 0"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
)

_LICENSE_URLS = (
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", f"{_OSI_URL} mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("bsd-2-clause", "opensource", f"{_OSI_URL} bsd 2 clause"),
    ("bsd-3-clause", "opensource", f"{_OSI_URL} bsd 3 clause"),
    ("isc", "opensource", f"{_OSI_URL} isc"),
    ("gpl", "gnu", f"{_GNU_URL} gpl"),
    ("gpl-2", "gnu", f"{_GNU_URL} gpl 2 0"),
    ("gpl-3", "gnu", f"{_GNU_URL} gpl 3 0"),
    ("lgpl-2.1", "gnu", f"{_GNU_URL} lgpl 2 1"),
    ("lgpl-3", "gnu", f"{_GNU_URL} lgpl 3 0"),
    ("agpl-3", "gnu", f"{_GNU_URL} agpl(?: 3 0)?"),
    ("gfdl", "gnu", f"{_GNU_URL} fdl"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("unicode", "unicode", "unicode org (?:copyright|license)"),
    ("gutenberg", "gutenberg", "gutenberg org (?:policy )?license"),
)

_LICENSE_TEXTS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "mpl-2",
        "mozilla",
        "source code form is subject to the terms of the mozilla public license",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "gpl-2",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3",
        "copyleft",
        "general public license is a free copyleft license for software and other",
    ),
    (
        "agpl-3",
        "cooperation",
        "ensure cooperation with the community in the case of network server",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("perl", "perl", "under the same terms as (?:the )?perl(?: 5)?(?: itself)?"),
    ("ruby", "ruby", "under the same (?:terms|license) as ruby"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php", "this product includes php software freely available"),
    (
        "classpath-exception",
        "independent",
        "permission to link this library with independent modules",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium",
    ),
    (
        "us-government",
        "government",
        "(?:is a )?work of the (?:united states|u s) (?:federal )?government",
    ),
)

_BASE_PHRASES = (
    ("mit", "mit", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
)

_GRANTS = (
    ("mit", "mit", f"{_GRANTED_UNDER}(?:the |an? )?mit(?: style)?(?: {_LICENSE})?"),
    (
        "apache-2",
        "apache",
        f"{_GRANTED_UNDER}(?:the )?apache(?: {_LICENSE})? {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "bsd",
        "bsd",
        f"(?:{_GRANTED_UNDER}|governed by )(?:the |a )?bsd(?: style)? {_LICENSE}",
    ),
    ("isc", "isc", f"{_GRANTED_UNDER}(?:the )?isc(?: {_LICENSE})?"),
    ("gpl-2-or-later", "general", f"{_GPL} {_VERSION_PREFIX}2(?: 0)?{_OR_LATER}"),
    ("gpl-3-or-later", "general", f"{_GPL} {_VERSION_PREFIX}3(?: 0)?{_OR_LATER}"),
    (
        "gpl-2-or-later",
        "gpl gplv2",
        f"(?:gpl {_VERSION_PREFIX}2(?: 0)?|gplv2){_OR_LATER}",
    ),
    (
        "gpl-3-or-later",
        "gpl gplv3",
        f"(?:gpl {_VERSION_PREFIX}3(?: 0)?|gplv3){_OR_LATER}",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "mit", "sous (?:la )?licence mit|bajo (?:la )?licencia mit"),
    (
        "apache-2",
        "apache",
        f"(?:licence apache|licencia apache|apache lizenz) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl", "générale", "licence publique générale(?: gnu)?"),
    ("gpl", "pública", "licencia pública general(?: de)?(?: gnu)?"),
)

_FULL_NAMES = (
    (
        "apache-2",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?|apache 2(?: 0)? {_LICENSE}",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("gpl-1", "general", f"{_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2", "general", f"{_GPL} {_VERSION_PREFIX}2(?: 0)?|version 2 of the {_GPL}"),
    ("gpl-3", "general", f"{_GPL} {_VERSION_PREFIX}3(?: 0)?|version 3 of the {_GPL}"),
    ("lgpl-2", "lesser library", f"{_LGPL} {_VERSION_PREFIX}2(?: 0)?(?:{_OR_LATER})?"),
    ("lgpl-2.1", "lesser library", f"{_LGPL} {_VERSION_PREFIX}2 1(?:{_OR_LATER})?"),
    ("lgpl-3", "lesser library", f"{_LGPL} {_VERSION_PREFIX}3(?: 0)?(?:{_OR_LATER})?"),
    ("agpl-3", "affero", f"{_AGPL} {_VERSION_PREFIX}3(?: 0)?(?:{_OR_LATER})?"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    (
        "bsd-2-clause",
        "bsd",
        f"bsd (?:2|two) clause|(?:2 clause|two clause|simplified) bsd {_LICENSE}",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"bsd (?:3|three) clause|(?:3|three) clause bsd(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:original|4 clause) bsd {_LICENSE}",
    ),
    ("0bsd", "bsd", f"bsd zero clause|zero clause bsd(?: {_LICENSE})?"),
    ("mit-0", "mit", f"mit no attribution(?: {_LICENSE})?"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"(?:mit )?x11 {_LICENSE}"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("epl-1", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1(?: 0)?"),
    ("epl-2", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("edl-1", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cpl-1", "common", f"common public {_LICENSE}"),
    ("cpal-1", "attribution", f"common public attribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    (
        "cecill",
        "cecill",
        f"cecill(?: [bc])? (?:free software )?{_LICENSE}|licence cecill",
    ),
    ("artistic-2", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE} {_VERSION_PREFIX}[123] [01]"),
    ("ecl-2", "educational", f"educational community {_LICENSE}"),
    ("bsl-1", "boost", f"boost software {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa open source {_LICENSE}"),
    ("psf-2", "python", f"python software foundation {_LICENSE}"),
    ("upl-1", "permissive", f"universal permissive {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("mulan-psl", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("blue-oak-1", "oak", f"blue oak model {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?(?:notice and )?|document ){_LICENSE}",
    ),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("wtfpl", "want", f"do what the [a-z]{{1,8}} you want to public {_LICENSE}"),
    ("sspl-1", "server", f"server side public {_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic-2", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("polyform-noncommercial", "polyform", f"polyform noncommercial(?: {_LICENSE})?"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "openrail",
        "rail openrail",
        f"(?:creativeml |bigscience )?open ?rail(?: m)? {_LICENSE}",
    ),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla-permissive", "permissive", "community data license agreement permissive"),
    ("cdla-sharing", "sharing", "community data license agreement sharing"),
    ("ogl-uk", "government", f"open government licence {_VERSION_PREFIX}[123] 0"),
    ("ogl-canada", "canada", "open government licence canada"),
    ("etalab", "ouverte", "licence ouverte(?: etalab)?"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("fal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("cc-by", "commons", _CC),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc0", "commons", "creative commons (?:zero|cc0|public domain dedication)"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|paternité|atribución|reconocimiento)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", f"{_CC} pas d[ ’]utilisation commerciale"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
)

_SHORT_NAMES = (
    ("cc-by", "cc", f"cc by(?: [1-4] [05]| {_LICENSE})"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc-nd", "nc", "cc by nc nd"),
    ("cc0", "cc0", f"cc0 (?:1 0|{_LICENSE}|waiver)|under (?:the )?cc0"),
    ("gpl-2", "gpl gplv2 gpl2", f"(?:gnu )?(?:gpl {_VERSION_PREFIX}2(?: 0)?|gplv?2)"),
    ("gpl-3", "gpl gplv3 gpl3", f"(?:gnu )?(?:gpl {_VERSION_PREFIX}3(?: 0)?|gplv?3)"),
    ("lgpl-2.1", "lgpl lgplv2", f"(?:gnu )?(?:lgpl {_VERSION_PREFIX}|lgplv)2 1"),
    ("lgpl-3", "lgpl lgplv3", f"(?:gnu )?(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)?"),
    ("agpl-3", "agpl agplv3", f"(?:gnu )?(?:agpl {_VERSION_PREFIX}|agplv)3(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-1", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("eupl", "eupl", f"eupl {_VERSION_PREFIX}1 [012]"),
    ("cddl", "cddl", f"cddl (?:{_VERSION_PREFIX}1 [01]|{_LICENSE}|header start)"),
    ("odbl", "odbl", f"odbl (?:{_VERSION_PREFIX}1 0|{_LICENSE})"),
    ("apache-2", "apache", f"{_LICENSE} apache 2 0"),
)

_RIGHTS_RESERVED = (
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){0,9} prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal )?{_NC} (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("no-text-mining", "mining", "(?:rights|those) for text and data mining"),
    (
        "no-model-training",
        "train",
        "(?:may|must) not be used to train (?:ai|machine learning)",
    ),
)

_MENTIONS = (
    ("mit", "mit", f"mit {_LICENSE}d?|{_LICENSE} mit"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd(?: style)? {_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("gpl", "general", _GPL),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?"),
    ("lgpl", "lesser library lgpl", f"{_LGPL}|gnu lgpl"),
    ("agpl", "affero agpl", f"{_AGPL}|gnu agpl"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("creative-commons", "commons", f"creative commons {_LICENSE}"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    (
        "public-domain",
        "domaine dominio",
        "dans le domaine public|(?:de|en el) dominio público",
    ),
)

SIGNATURES = tuple(
    Signature(label, keywords.split(), pattern, confidence, entries is _BASE_PHRASES)
    for entries, confidence in (
        (_NEGATIONS, 0.0),
        (_SPDX_IDENTIFIERS, 1.0),
        (_LICENSE_URLS, 0.95),
        (_LICENSE_TEXTS, 0.9),
        (_BASE_PHRASES, 0.9),
        (_GRANTS, 0.9),
        (_FULL_NAMES, 0.8),
        (_SHORT_NAMES, 0.7),
        (_RIGHTS_RESERVED, 0.6),
        (_MENTIONS, 0.4),
    )
    for label, keywords, pattern in entries
)
