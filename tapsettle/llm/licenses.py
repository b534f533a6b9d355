"""Licence statements in texts by ordered signature rules.

A few phrases are counted wherever their words stand one after another. Beyond
them, every known licence is looked for by a family of signatures: machine
readable tags, links, grants, titles and mere mentions, in this order of
priority. Characteristic sentences tell the licence of texts that do not name
it. A rule only runs on texts that hold one of its keywords. Where detections
overlap, one that lies inside another of equal or higher priority is dropped,
so that "GNU Lesser General Public License" is not also reported as the GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapsettle.llm.licence_wordings import WORDINGS
from tapsettle.llm.tables import read_columns

#: Phrases found by their words alone, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
_GAP = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_PHRASE_RULES = [
    (re.compile(rb"(?<!%s)%s(?!%s)" % (w := rb"[0-9a-z\x80-\xFF]", (_GAP + b"+").join(p.encode().split()), w)), label, p.split()[-1].encode())
    for p, label in PHRASES.items()
]
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_VERSION = r"(?:,?\s*(?:version|v\.?)?\s*)"
_GNU = r"gnu\s+general\s+public\s+licen[sc]e"
_PUBLISHED = r"(?:,?\s+as\s+published\s+by\s+the\s+free\s+software\s+foundation[;,:]?(?:\s+either)?)?"
#: Label, keywords, short tag, and pattern of the written name (lower case). Every written name holds one of the keywords.
LICENSES = [
    ("mit", "mit expat x11", r"mit", r"(?:mit|expat|x11)[\s-]+licen[sc]e"),
    ("mit-0", "mit", r"mit-0", r"mit[\s-]+no[\s-]+attribution"),
    ("apache-2", "apache", r"apache-2\.0", r"apache(?:\s+software)?\s+licen[sc]e" + _VERSION + r"2(?:\.0)?"),
    ("apache-1.1", "apache", r"apache-1\.1", r"apache(?:\s+software)?\s+licen[sc]e" + _VERSION + r"1\.1"),
    ("gpl-2", "gnu", r"gpl-2\.0(?:-only|-or-later|\+)?", _GNU + _PUBLISHED + _VERSION + r"2"),
    ("gpl-3", "gnu", r"gpl-3\.0(?:-only|-or-later|\+)?", _GNU + _PUBLISHED + _VERSION + r"3"),
    ("gpl", "gnu gpl", r"gpl", rf"(?:{_GNU}|gnu\s+gpl|gpl\s?v?[123](?:\.0)?)"),
    ("lgpl", "lesser library", r"lgpl-[23]\.[01](?:-only|-or-later|\+)?", r"gnu\s+(?:lesser|library)\s+general\s+public\s+licen[sc]e"),
    ("agpl-3", "affero", r"agpl-3\.0(?:-only|-or-later|\+)?", r"gnu\s+affero\s+general\s+public\s+licen[sc]e"),
    ("gfdl", "gnu", r"gfdl-1\.[123]", r"gnu\s+free\s+documentation\s+licen[sc]e"),
    ("bsd-2", "bsd", r"bsd-2-clause", r"(?:bsd[\s-]+2[\s-]+clause|2[\s-]+clause\s+bsd|simplified\s+bsd|freebsd)\s+licen[sc]e"),
    ("bsd-3", "bsd", r"bsd-3-clause", r"(?:bsd[\s-]+3[\s-]+clause|3[\s-]+clause\s+bsd|new\s+bsd|modified\s+bsd)\s+licen[sc]e"),
    ("bsd-4", "bsd", r"bsd-4-clause", r"(?:4[\s-]+clause|original)\s+bsd\s+licen[sc]e"),
    ("bsd", "bsd", r"bsd", r"bsd(?:[\s-]+style)?\s+licen[sc]e"),
    ("0bsd", "bsd", r"0bsd", r"(?:zero[\s-]+clause\s+bsd|0bsd)\s+licen[sc]e"),
    ("mpl-2", "mozilla", r"mpl-2\.0", r"mozilla\s+public\s+licen[sc]e" + _VERSION + r"2(?:\.0)?"),
    ("mpl-1.1", "mozilla", r"mpl-1\.1", r"mozilla\s+public\s+licen[sc]e" + _VERSION + r"1\.1"),
    ("epl-2", "eclipse", r"epl-2\.0", r"eclipse\s+public\s+licen[sc]e" + _VERSION + r"2(?:\.0)?"),
    ("epl-1", "eclipse", r"epl-1\.0", r"eclipse\s+public\s+licen[sc]e" + _VERSION + r"1(?:\.0)?"),
    ("cddl", "distribution", r"cddl-1\.[01]", r"common\s+development\s+and\s+distribution\s+licen[sc]e"),
    ("isc", "isc", r"isc", r"isc\s+licen[sc]e"),
    ("zlib", "zlib", r"zlib", r"zlib(?:/libpng)?\s+licen[sc]e"),
    ("boost", "boost", r"bsl-1\.0", r"boost\s+software\s+licen[sc]e"),
    ("unlicense", "unlicense", r"unlicense", r"the\s+unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("artistic-2", "artistic", r"artistic-2\.0", r"artistic\s+licen[sc]e" + _VERSION + r"2(?:\.0)?"),
    ("artistic", "artistic", r"artistic-1\.0", r"artistic\s+licen[sc]e"),
    ("eupl", "european", r"eupl-1\.[12]", r"european\s+union\s+public\s+licen[sc]e"),
    ("ofl", "font", r"ofl-1\.1", r"(?:sil\s+)?open\s+font\s+licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql", r"postgresql\s+licen[sc]e"),
    ("python", "python", r"psf-2\.0", r"python\s+software\s+foundation\s+licen[sc]e"),
    ("php", "php", r"php-3\.01?", r"php\s+licen[sc]e"),
    ("ms-pl", "microsoft", r"ms-pl", r"microsoft\s+public\s+licen[sc]e"),
    ("odbl", "database", r"odbl-1\.0", r"open\s+(?:data\s+commons\s+open\s+)?database\s+licen[sc]e"),
    ("bsl-1.1", "business", r"busl-1\.1", r"business\s+source\s+licen[sc]e"),
    ("sspl", "server", r"sspl-1\.0", r"server\s+side\s+public\s+licen[sc]e"),
    ("cc0", "cc0", r"cc0-1\.0", r"cc0(?:\s+1\.0)?"),
    *(
        (f"cc-{tag}", "cc creative", rf"cc-{tag}-[1-4]\.[05]", rf"(?:cc|creative\s+commons)[\s-]+(?:{short}|{long})(?![\s-]*(?:nc|nd|sa|non|no|share))")
        for tag, short, long in (
            ("by", r"by", r"attribution"),
            ("by-sa", r"by[\s-]+sa", r"attribution[\s-]+share[\s-]?alike"),
            ("by-nd", r"by[\s-]+nd", r"attribution[\s-]+no[\s-]?deriv\w+"),
            ("by-nc", r"by[\s-]+nc", r"attribution[\s-]+non[\s-]?commercial"),
            ("by-nc-sa", r"by[\s-]+nc[\s-]+sa", r"attribution[\s-]+non[\s-]?commercial[\s-]+share[\s-]?alike"),
            ("by-nc-nd", r"by[\s-]+nc[\s-]+nd", r"attribution[\s-]+non[\s-]?commercial[\s-]+no[\s-]?deriv\w+"),
        )
    ),
]
#: Forms of a licence statement, most reliable first: pattern, confidence and the
#: keyword that forms naming the short tag look for instead of the licence's own ones.
FORMS = [
    (r"spdx-license-identifier:\s*(?:{tag})(?![\w.-])", 1.0, "spdx"),
    (r"(?:opensource\.org|spdx\.org|choosealicense\.com)/licenses?/(?:{tag})(?![\w-])", 0.95, "/license"),
    (r"(?:licen[sc]ed|released|distributed|available|provided|published|redistributed?|covered)\s+under\s+(?:the\s+)?(?:terms\s+of\s+)?(?:the\s+)?(?:{name})(?!\w)", 0.9, None),
    (r"licen[sc]e\s*[:=]\s*[\"']?(?:the\s+)?(?:{tag}|{name})(?![\w-])", 0.85, "licen"),
    (r"(?:^|\n)[#*/\s]*(?:the\s+)?(?:{name})[.\s]*(?=\n|$)", 0.7, None),
    (r"(?<!\w)(?:{name})(?!\w)", 0.5, None),
]
#: No rule built from a licence's name matches a text without one of these.
GATE = (b"licen", b"spdx", b"cc", b"creative", b"gpl", b"wtfpl", b"attribution")


@dataclass(frozen=True)
class Rule:
    """One signature: lower ``priority`` wins where detections overlap."""

    priority: int
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    confidence: float


RULES = [
    Rule(priority, label, tuple((own or keywords).encode().split()), re.compile(form.replace("{tag}", tag).replace("{name}", name).encode()), confidence)
    for priority, (form, confidence, own) in enumerate(FORMS)
    for label, keywords, tag, name in LICENSES
]


def _wording(sentence: str) -> re.Pattern:
    """The pattern of a sentence's words in a lower-cased text; "..." stands for up to 3,000 bytes of anything."""
    words = sentence.replace("'", " ").replace("license", "licen[sc]e").split()
    parts = []
    for i, word in enumerate(words):
        gap = "[^0-9a-z]+" if i + 1 < len(words) else "(?![0-9a-z])"
        if word == "...":
            parts.append(r".{0,3000}?(?<![0-9a-z])")
        elif word.endswith("?"):
            parts.append(f"(?:(?:{word[:-1]}){gap})?")
        else:
            parts.append(f"(?:{word}){gap}" if "|" in word else word + gap)
    return re.compile("".join(parts).encode(), re.DOTALL)


NAMED = len(RULES)
RULES += [Rule(priority, label, (keyword.encode(),), _wording(words), FORMS[priority][1]) for label, priority, keyword, words in WORDINGS]
_KEYWORDS = {k for rule in RULES for k in rule.keywords}


def rules_for(lowered: bytes) -> list[Rule]:
    """The rules that a lower-cased text can match, by its keywords."""
    first = 0 if any(word in lowered for word in GATE) else NAMED
    held = {k for k in _KEYWORDS if k in lowered}
    return [rule for rule in RULES[first:] if not held.isdisjoint(rule.keywords)] if held else []


def detections(lowered: bytes) -> list[tuple[int, int, str, float]]:
    """Start, end, label and confidence of the licences in a lower-cased text, in UTF-8 bytes.

    A detection inside another of equal or higher priority is suppressed.
    """
    found = [
        (rule.priority, m.start() - m.end(), m.start(), m.end(), rule)
        for rule in rules_for(lowered)
        for m in rule.pattern.finditer(lowered)
    ]
    kept: list[tuple[int, int, str, float]] = []
    # Kept detections that lie in no other one; both their starts and their ends rise.
    starts: list[int] = []
    ends: list[int] = []
    for _, _, start, end, rule in sorted(found, key=lambda f: f[:4]):
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        kept.append((start, end, rule.label, rule.confidence))
        covered = bisect_right(ends, end, lo=at)
        starts[at:covered], ends[at:covered] = [start], [end]
    return sorted(kept)


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, phrase places, first and last of them, phrase labels, all labels and confidence."""
    lowered = (text or "").encode("utf-8", "surrogatepass").lower()
    inside = _IN_WORD[np.frombuffer(lowered, dtype=np.uint8)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    places, base = [], set()
    for pattern, label, last in _PHRASE_RULES:
        if last in lowered:
            at = [m.start() for m in pattern.finditer(lowered)]
            places += at
            base |= {label} if at else set()
    method = detections(lowered)
    words = [int(np.count_nonzero(starts[:p])) for p in (min(places), max(places))] if places else [None, None]
    labels = base | {d[2] for d in method}
    score = 1.0 if base else max((d[3] for d in method), default=0.0)
    return int(np.count_nonzero(starts)), len(places), *words, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document.

    Takes ``doc_id`` and ``text``; A-Z are lower-cased. Returns per row the
    number of words, the places of the base phrases, the first and last word
    where one starts (from 0, NULL without any), their labels, all labels and
    a confidence from 0 to 1. NULL and empty texts have no words.
    """
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    names = [f.split()[0] for f in fields.split(", ")]

    @F.pandas_udf(fields)
    def found(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([scan(t) for t in texts], columns=names)
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", found(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(read_columns(spark, root, "documents", "doc_id", "text"))
