"""License statement signatures, grouped by type in descending order of priority.

A signature is a regular expression over lowercase words separated by single spaces. ASCII
punctuation is stripped, so "CC BY-SA 4.0" becomes "cc by sa 4 0". The keyword is marked with angle
brackets and must appear as a whole word in every match. " ..." skips up to six words.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

LICENSE = "licen[cs]e"
LICENSED = "(?:licen[cs]ed|released|distributed|published|available|provided)"
VERSION = "(?:version |ver |v |v)?"
PUBLISHED = f"(?: as published by ... version | {VERSION})"
LATER = "(?: only| or later)?"
CC_VERSION = "(?: [1-4] [05])?"
ATTRIBUTION = "creative commons <attribution>"
NC = "non ?commercial"
ND = "no ?deriv(?:atives|ative works|s)"
SA = "share ?alike"
SPDX = "<spdx> license identifier"
CC_SITE = "<creativecommons> org licenses"
GNU_SITE = "<gnu> org (?:licenses|copyleft)(?: old licenses)?"
OSI_SITE = "<opensource> org licenses?"

# False positives that resemble license statements. They have no label.
NEGATION_SIGNATURES = (
    (None, f"not {LICENSED} <under>(?: the| an?)?(?: gnu)?(?: lesser| affero)? \\S+"),
    (
        None,
        f"no <longer> {LICENSED} under(?: the| an?)?(?: gnu)?(?: lesser| affero)? \\S+",
    ),
    (None, "not(?: yet)? in the public <domain>"),
    (None, "public <domain> names?"),
    (None, "<cc> by (?:email|e mail|mail|post|fax|mistake|default)"),
    (
        None,
        f"<incompatible> with the(?: gnu)? (?:[al]?gpl\\S*|general public {LICENSE})",
    ),
)

TAG_SIGNATURES = (
    ("0bsd", f"{SPDX} 0bsd"),
    ("afl-3.0", f"{SPDX} afl 3 0"),
    ("agpl-3.0", f"{SPDX} agpl 3 0{LATER}"),
    ("apache-1.1", f"{SPDX} apache 1 1"),
    ("apache-2.0", f"{SPDX} apache 2 0"),
    ("artistic-2.0", f"{SPDX} artistic 2 0"),
    ("bsd-2-clause", f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", f"{SPDX} bsd 3 clause"),
    ("bsd-4-clause", f"{SPDX} bsd 4 clause"),
    ("bsl-1.0", f"{SPDX} bsl 1 0"),
    ("busl-1.1", f"{SPDX} busl 1 1"),
    ("cc-by", f"{SPDX} cc by{CC_VERSION}"),
    ("cc-by-nc", f"{SPDX} cc by nc{CC_VERSION}"),
    ("cc-by-nc-nd", f"{SPDX} cc by nc nd{CC_VERSION}"),
    ("cc-by-nc-sa", f"{SPDX} cc by nc sa{CC_VERSION}"),
    ("cc-by-nd", f"{SPDX} cc by nd{CC_VERSION}"),
    ("cc-by-sa", f"{SPDX} cc by sa{CC_VERSION}"),
    ("cc0", f"{SPDX} cc0 1 0"),
    ("cddl", f"{SPDX} cddl 1 [01]"),
    ("epl-1.0", f"{SPDX} epl 1 0"),
    ("epl-2.0", f"{SPDX} epl 2 0"),
    ("eupl", f"{SPDX} eupl 1 [012]"),
    ("gfdl", f"{SPDX} gfdl 1 [123]{LATER}"),
    ("gpl-2.0", f"{SPDX} gpl 2 0{LATER}"),
    ("gpl-3.0", f"{SPDX} gpl 3 0{LATER}"),
    ("isc", f"{SPDX} isc"),
    ("lgpl-2.0", f"{SPDX} lgpl 2 0{LATER}"),
    ("lgpl-2.1", f"{SPDX} lgpl 2 1{LATER}"),
    ("lgpl-3.0", f"{SPDX} lgpl 3 0{LATER}"),
    ("mit", f"{SPDX} mit"),
    ("mit-0", f"{SPDX} mit 0"),
    ("mpl-1.1", f"{SPDX} mpl 1 1"),
    ("mpl-2.0", f"{SPDX} mpl 2 0"),
    ("odbl", f"{SPDX} odbl 1 0"),
    ("ofl", f"{SPDX} ofl 1 [01]"),
    ("unlicense", f"{SPDX} unlicense"),
    ("wtfpl", f"{SPDX} wtfpl"),
    ("zlib", f"{SPDX} zlib"),
)

URL_SIGNATURES = (
    ("agpl", f"{GNU_SITE} agpl"),
    ("agpl-3.0", f"{GNU_SITE} agpl 3 0"),
    ("apache-1.1", "<apache> org licenses license 1 1"),
    ("apache-2.0", "<apache> org licenses license 2 0"),
    ("apache-2.0", f"{OSI_SITE} apache 2 0"),
    ("bsd-2-clause", f"{OSI_SITE} bsd 2 clause"),
    ("bsd-3-clause", f"{OSI_SITE} bsd 3 clause"),
    ("bsl-1.0", "<boost> org license 1 0"),
    ("cc-by", f"{CC_SITE} by{CC_VERSION}"),
    ("cc-by-nc", f"{CC_SITE} by nc{CC_VERSION}"),
    ("cc-by-nc-nd", f"{CC_SITE} by (?:nc nd|nd nc){CC_VERSION}"),
    ("cc-by-nc-sa", f"{CC_SITE} by nc sa{CC_VERSION}"),
    ("cc-by-nd", f"{CC_SITE} by nd{CC_VERSION}"),
    ("cc-by-sa", f"{CC_SITE} by sa{CC_VERSION}"),
    ("cc0", "<creativecommons> org publicdomain zero"),
    ("epl-1.0", "<eclipse> org legal epl v10"),
    ("epl-2.0", "<eclipse> org legal epl (?:2 0|v20)"),
    ("gfdl", f"{GNU_SITE} fdl"),
    ("gpl", f"{GNU_SITE} gpl"),
    ("gpl-2.0", f"{GNU_SITE} gpl 2 0"),
    ("gpl-3.0", f"{GNU_SITE} gpl 3 0"),
    ("isc", f"{OSI_SITE} isc"),
    ("lgpl", f"{GNU_SITE} (?:lgpl|lesser)"),
    ("lgpl-2.1", f"{GNU_SITE} lgpl 2 1"),
    ("lgpl-3.0", f"{GNU_SITE} lgpl 3 0"),
    ("mit", f"{OSI_SITE} mit"),
    ("mpl-2.0", "<mozilla> org(?: en us)? mpl 2 0"),
    ("odbl", "<opendatacommons> org licenses odbl"),
    ("odc-by", "<opendatacommons> org licenses by"),
    ("ofl", "scripts <sil> org ofl"),
    ("ogl", "<nationalarchives> gov uk doc open government licence"),
    ("pddl", "<opendatacommons> org licenses pddl"),
    ("public-domain", "<creativecommons> org publicdomain mark"),
    ("unlicense", "<unlicense> org"),
)

# Excerpts from license texts and their standard headers.
PASSAGE_SIGNATURES = (
    (
        "apache-2.0",
        "licensed to the <apache> software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction and distribution as defined by <sections> 1 through 9",
    ),
    ("beerware", "you think this stuff is worth it you can buy me a <beer>"),
    (
        "bsd",
        "<redistribution> and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "neither the name of ... nor the names of ... may be used to <endorse>",
    ),
    (
        "bsd-4-clause",
        "all advertising materials <mentioning> features or use of this software",
    ),
    (
        "bsl-1.0",
        "<hereby> granted free of charge to any person or organization obtaining a copy",
    ),
    ("cc0", "has <waived> all copyright and related or neighbou?ring rights"),
    (
        "fsf-permissive",
        "are permitted in any medium without <royalty> provided the copyright",
    ),
    ("gfdl", "with no <invariant> sections no front cover texts"),
    ("isc", "for any purpose with or without fee is <hereby> granted"),
    (
        "mit",
        "permission is <hereby> granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2.0", "if a copy of the <mpl> was not distributed with this file"),
    ("ofl", "this <font> software is licensed under the sil open font license"),
    ("postgresql", "without fee and without a written agreement is <hereby> granted"),
    (
        "proprietary",
        "<unauthorized> copying of this file via any medium is strictly prohibited",
    ),
    ("reserved", "no part of this \\S+ may be <reproduced>"),
    (
        "unlicense",
        "this is free and <unencumbered> software released into the public domain",
    ),
    ("zlib", "the origin of this software must not be <misrepresented>"),
)

VERSIONED_NAME_SIGNATURES = (
    ("afl-3.0", f"<academic> free {LICENSE}(?: afl)? {VERSION}3 0"),
    ("agpl-3.0", f"<affero> general public {LICENSE}(?: agpl)?{PUBLISHED}3"),
    ("agpl-3.0", f"<agpl> {VERSION}3"),
    ("agpl-3.0", "<agplv3>"),
    ("apache-1.1", f"<apache>(?: software)? {LICENSE} {VERSION}1 1"),
    ("apache-2.0", f"<apache>(?: software)? {LICENSE} {VERSION}2(?: 0)?"),
    ("apache-2.0", f"<apache> {VERSION}2(?: 0)? {LICENSE}d?"),
    (
        "apache-2.0",
        f"(?:{LICENSE}|{LICENSED} under)(?: the)? <apache> {VERSION}2(?: 0)?",
    ),
    ("artistic-2.0", f"<artistic> {LICENSE} {VERSION}2 0"),
    ("bsd-2-clause", "<bsd> (?:2|two) clause"),
    ("bsd-2-clause", "(?:(?:2|two) clause|simplified) <bsd>"),
    ("bsd-3-clause", "<bsd> (?:3|three) clause"),
    ("bsd-3-clause", f"(?:(?:3|three) clause|new|modified|revised) <bsd> {LICENSE}"),
    ("bsd-4-clause", "<bsd> (?:4|four) clause"),
    ("bsl-1.0", f"<boost> software {LICENSE}"),
    ("busl-1.1", f"<business> source {LICENSE} {VERSION}1 1"),
    ("elastic-2.0", f"<elastic> {LICENSE} {VERSION}2(?: 0)?"),
    ("epl-1.0", f"<eclipse> public {LICENSE} {VERSION}1 0"),
    ("epl-2.0", f"<eclipse> public {LICENSE} {VERSION}2 0"),
    ("epl-2.0", f"<epl> {VERSION}2 0"),
    ("gpl-1.0", f"<general> public {LICENSE}(?: gpl)?{PUBLISHED}1"),
    ("gpl-2.0", f"<general> public {LICENSE}(?: gpl)?{PUBLISHED}2"),
    ("gpl-2.0", f"<gpl> {VERSION}2"),
    ("gpl-2.0", "<gplv2>"),
    ("gpl-3.0", f"<general> public {LICENSE}(?: gpl)?{PUBLISHED}3"),
    ("gpl-3.0", f"<gpl> {VERSION}3"),
    ("gpl-3.0", "<gplv3>"),
    (
        "lgpl-2.0",
        f"(?:library|lesser) <general> public {LICENSE}(?: lgpl)?{PUBLISHED}2",
    ),
    ("lgpl-2.1", f"<lesser> general public {LICENSE}(?: lgpl)?{PUBLISHED}2 1"),
    ("lgpl-2.1", f"<lgpl> {VERSION}2 1"),
    ("lgpl-2.1", "<lgplv2> 1"),
    ("lgpl-3.0", f"<lesser> general public {LICENSE}(?: lgpl)?{PUBLISHED}3"),
    ("lgpl-3.0", f"<lgpl> {VERSION}3"),
    ("lgpl-3.0", "<lgplv3>"),
    ("mit-0", "mit no <attribution>"),
    ("mpl-1.1", f"<mozilla> public {LICENSE} {VERSION}1 1"),
    ("mpl-2.0", f"<mozilla> public {LICENSE} {VERSION}2(?: 0)?"),
    ("mpl-2.0", f"<mpl> {VERSION}2(?: 0)?"),
    ("osl-3.0", f"open <software> {LICENSE}(?: osl)? {VERSION}3 0"),
)

NAME_SIGNATURES = (
    ("cc-by", "<cc> by"),
    ("gpl", "<general> public license"),
    ("reserved", "all rights <reserved>"),
    ("afl", f"<academic> free {LICENSE}"),
    ("agpl", f"<affero>(?: gnu)? (?:general public {LICENSE}|gpl)"),
    ("agpl", "<agpl>"),
    ("apache", f"<apache>(?: software)? {LICENSE}"),
    ("artistic", f"(?:perl|under the) <artistic> {LICENSE}"),
    ("bsd", f"<bsd>(?: style)? {LICENSE}d?"),
    ("cc-by", ATTRIBUTION),
    ("cc-by", "creative commons <namensnennung>"),
    ("cc-by", "creative commons <atribución>"),
    ("cc-by", "creative commons <reconocimiento>"),
    ("cc-by", "creative commons <paternité>"),
    ("cc-by-nc", "<cc> by nc"),
    ("cc-by-nc", f"{ATTRIBUTION} {NC}"),
    ("cc-by-nc", f"{ATTRIBUTION} pas d(?:’| )utilisation commerciale"),
    ("cc-by-nc", "creative commons <namensnennung> nicht ?kommerziell"),
    ("cc-by-nc", "creative <commons> (?:atribución|reconocimiento) no ?comercial"),
    ("cc-by-nc-nd", "<cc> by nc nd"),
    ("cc-by-nc-nd", f"{ATTRIBUTION} {NC} {ND}"),
    ("cc-by-nc-sa", "<cc> by nc sa"),
    ("cc-by-nc-sa", f"{ATTRIBUTION} {NC} {SA}"),
    ("cc-by-nd", "<cc> by nd"),
    ("cc-by-nd", f"{ATTRIBUTION} {ND}"),
    ("cc-by-nd", f"{ATTRIBUTION} pas de modification"),
    ("cc-by-nd", "creative commons <namensnennung> keine bearbeitung(?:en)?"),
    ("cc-by-sa", "<cc> by sa"),
    ("cc-by-sa", f"{ATTRIBUTION} {SA}"),
    ("cc-by-sa", f"{ATTRIBUTION} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "creative commons <namensnennung> weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", "creative <commons> (?:atribución|reconocimiento) compartir ?igual"),
    ("cc0", "<cc0>(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0", "creative <commons> zero"),
    ("cddl", f"common development and <distribution> {LICENSE}"),
    ("cdla", f"<community> data {LICENSE} agreement"),
    ("cecill", "<cecill>"),
    ("cpl", f"<common> public {LICENSE}"),
    ("dl-de", "<datenlizenz> deutschland"),
    ("ecl", f"<educational> community {LICENSE}"),
    ("epl", f"<eclipse> public {LICENSE}"),
    ("etalab", "licence <ouverte>"),
    ("eupl", f"european <union> public {LICENSE}"),
    ("eupl", "<eupl>"),
    ("free-art", f"free <art> {LICENSE}"),
    ("free-art", "licence art <libre>"),
    ("gfdl", f"free <documentation> {LICENSE}"),
    ("gfdl", "<gfdl>"),
    ("gpl", "general public <licence>"),
    ("gpl", "(?:gnu|under the) <gpl>"),
    ("gpl", f"<gpl> {LICENSE}d?"),
    ("gpl", "licence publique générale <gnu>"),
    ("gpl", "licencia pública general(?: de)? <gnu>"),
    ("isc", f"<isc> {LICENSE}"),
    ("lgpl", f"(?:lesser|library)(?: gnu)? <general> public {LICENSE}"),
    ("lgpl", "<lgpl>"),
    ("lppl", f"<latex> project public {LICENSE}"),
    ("mit", f"<mit>(?: x11| style)? {LICENSE}d?"),
    ("mit", f"(?:{LICENSE}|{LICENSED} under(?: the)?) <mit>(?: {LICENSE})?"),
    ("mit", f"<expat> {LICENSE}"),
    ("mpl", f"<mozilla> public {LICENSE}"),
    ("ms-pl", f"<microsoft> public {LICENSE}"),
    ("ms-rl", f"microsoft <reciprocal> {LICENSE}"),
    ("mulan-psl", f"<mulan> (?:psl|permissive software {LICENSE})"),
    ("ncsa", f"<ncsa> open source {LICENSE}"),
    ("odbl", f"open <database> {LICENSE}"),
    ("odbl", "<odbl>"),
    ("odc-by", f"open data commons <attribution> {LICENSE}"),
    ("ofl", f"open <font> {LICENSE}"),
    ("ogl", f"open <government> {LICENSE}"),
    ("openrail", "<openrail>"),
    ("openssl", f"<openssl> {LICENSE}"),
    ("pddl", f"public domain <dedication> and {LICENSE}"),
    ("php", f"<php> {LICENSE}"),
    ("polyform", f"<polyform> ... {LICENSE}"),
    ("postgresql", f"<postgresql> {LICENSE}"),
    ("proprietary", "<proprietary> and confidential"),
    ("proprietary", "confidential and <proprietary>"),
    ("proprietary", f"end user {LICENSE} <agreement>"),
    ("psf", f"<python> software foundation {LICENSE}"),
    (
        "public-domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public <domain>",
    ),
    ("public-domain", "public <domain> (?:mark|dedication)"),
    ("reserved", "alle rechte <vorbehalten>"),
    ("reserved", "tous <droits> r[ée]serv[ée]s"),
    ("reserved", "todos los derechos <reservados>"),
    ("reserved", "todos os direitos <reservados>"),
    ("reserved", "tutti i diritti(?: sono)? <riservati>"),
    ("reserved", "alle rechten <voorbehouden>"),
    ("reserved", "<wszelkie> prawa zastrzeżone"),
    ("sspl", f"<server> side public {LICENSE}"),
    ("unlicense", "the <unlicense>"),
    ("upl", f"universal <permissive> {LICENSE}"),
    ("w3c", f"<w3c> (?:software|document)(?: and document| notice and)? {LICENSE}"),
    ("wtfpl", "<wtfpl>"),
    ("zlib", f"<zlib>(?: libpng)? {LICENSE}"),
    ("zpl", f"<zope> public {LICENSE}"),
)

# Usage terms that do not name a specific license.
HINT_SIGNATURES = (
    ("copyright", "<copyright>(?: c| ©)? (?:19|20)[0-9][0-9]"),
    ("copyright", "<©> (?:19|20)[0-9][0-9]"),
    ("creative-commons", "creative <commons>"),
    ("creative-commons", "some rights <reserved>"),
    ("no-redistribution", "(?:may|must) not be ... <redistributed>"),
    ("no-redistribution", "do not <redistribute>"),
    (
        "no-training",
        "not be used (?:for|to) train(?:ing)? ... (?:ai|learning|language) <models>",
    ),
    ("no-training", "text and data <mining> ... (?:reserved|prohibited)"),
    ("non-commercial", "for non <commercial> (?:use|purposes) only"),
    ("non-commercial", "for (?:personal|educational|research) <use> only"),
    ("other", f"{SPDX} \\S+"),
    ("other", f"<licensed> under ... {LICENSE}"),
)


class Rule(NamedTuple):
    """A compiled signature. When matches overlap, the higher priority takes precedence."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float


def compile_rules(
    signatures: Iterable[tuple[str | None, str]], priority: int, confidence: float
) -> Iterator[Rule]:
    """Compile (label, signature) pairs into rules."""
    for label, signature in signatures:
        (keyword,) = re.findall("<([^>]+)>", signature)
        pattern = signature.replace(f"<{keyword}>", keyword)
        pattern = pattern.replace(" ?", "(?: )?").replace(" ...", r"(?: \S+){0,6}?")
        yield Rule(label, keyword, pattern, priority, confidence)


RULES = (
    *compile_rules(NEGATION_SIGNATURES, priority=7, confidence=0.0),
    *compile_rules(TAG_SIGNATURES, priority=6, confidence=1.0),
    *compile_rules(URL_SIGNATURES, priority=5, confidence=0.95),
    *compile_rules(PASSAGE_SIGNATURES, priority=4, confidence=0.95),
    *compile_rules(VERSIONED_NAME_SIGNATURES, priority=3, confidence=0.9),
    *compile_rules(NAME_SIGNATURES, priority=2, confidence=0.75),
    *compile_rules(HINT_SIGNATURES, priority=1, confidence=0.4),
)
