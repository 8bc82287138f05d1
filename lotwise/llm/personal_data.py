"""Personal data in texts, also in disguise, with positions in the original text.

Plain identifiers are found in the text as it stands.  Disguised ones are
found in normalised copies: a transducer rewrites look-alike letters, spelled
digits and "at" / "dot" phrases, and remembers where each rewrite stands.
Matches that rest on a rewrite are mapped back through that record.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lotwise.llm.texts import bounded_batches, slabs

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[str, int, int]

#: Cyrillic and Greek letters that look like the Latin letter they stand for here.
LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЅЈαονικρτΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTXISJaovikptABEZHIKMNOPTYX"))
DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}

#: Ends of host names that make a bare "at" credible before plain dots ("at post.ru"); country codes that often end file names are left out.
ENDINGS = frozenset("""com org net edu gov info biz
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cd cf cg ch ci ck cl cm cn co cr cu
    cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu
    id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc me mg mh mk mn mo mp mq mr ms
    mt mu mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pn pr pt pw qa re ro ru rw sa sb sc sd se sg si sk sl sm sn sr
    ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw""".split())
#: Words that no host name ends in; before them a spelled "dot" is prose.
PROSE = frozenset("""we he she they the and or but if then than that this these those there when where while who whom whose which what why his her
    hers him them their our ours your yours its was were are has had have having not of on for from with because until would could should""".split())

# All of these are matched against lower-cased text.
_SPOKEN = re.compile(r"\s(?:at|dot)\s|[\[({<]\s*+(?:at|dot)\b")
_MARK = r"(?:(?<=\w)\s++(at|dot)\s++(?=\w)|(?<!\s)\s*+[\[({<]\s*+(at|dot)\s*+[\])}>]\s*+|[@.])"
_MARKS = re.compile(_MARK)
_CHAIN = re.compile(rf"(?:{_MARK}[\w%+-]*+)+")
_WORD = "(?:" + "|".join(DIGITS) + ")"
_WORDS = re.compile(_WORD)
_RUN = re.compile(rf"{_WORD}(?![^\W\d_])(?:[\s-]++{_WORD}(?![^\W\d_]))*+")
_DIGIT_NEXT = re.compile(r"[ ().-]*+[0-9]")
_FOREIGN = re.compile(r"[^\x00-ͯ]")

#: Source characters from start to end are written as the text given, which has one character or none.
Edit = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers in the text as it stands: leftmost matches of each kind that do not overlap."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return found


class _Letters(dict):
    """For ``str.translate``: the plain letter or digit that a character looks like, or itself."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if "！" <= char <= "～":  # full-width forms stand at a fixed distance from ASCII
            plain = chr(code - 0xFEE0)
        else:
            plain = str(unicodedata.digit(char)) if char.isdecimal() else LOOKALIKES.get(char, char)
        self[code] = plain
        return plain


_LETTERS = _Letters()


def _ends_host(label: str, spelled: bool) -> bool:
    return label in ENDINGS or spelled and len(label) > 1 and label.isalpha() and label not in PROSE


def _mark_edits(text: str) -> list[Edit]:
    """"At" and "dot" as signs: always in brackets, else only within an address, or "dot" between digits.

    An address is an "at" (or @) with dots after it up to the end of a host
    name.  If a dot is spelled, too, any letters can be that end.
    """
    edits: list[Edit] = []
    for chain in _CHAIN.finditer(text) if _SPOKEN.search(text) else ():
        if not (chain[1] or chain[2]):
            continue
        marks = list(_MARKS.finditer(text, *chain.span()))
        labels = [text[m.end():end] for m, end in zip(marks, [*(m.start() for m in marks[1:]), chain.end()])]
        signs = [{"at": "@", "dot": "."}.get(m[1] or m[2], m[0]) for m in marks]
        counts = [m[1] is None or s == "." and x[:1].isdecimal() and text[m.start() - 1].isdecimal() for m, s, x in zip(marks, signs, labels)]
        end, local = len(marks), False  # from the last "at" back: dots before an address's "at" belong to its name
        for i in range(len(marks) - 1, -1, -1):
            if signs[i] == "@":
                spelled = end if local else next((k for k in range(i + 1, end) if marks[k][1]), end)
                last = end - 1
                while last > i and not _ends_host(labels[last], spelled <= last):
                    last -= 1
                local = last > i
                if local:
                    counts[i:last + 1] = [True] * (last + 1 - i)
                end = i
            elif local:
                counts[i] = True
        edits += [(m.start(), m.end(), s) for m, s, c in zip(marks, signs, counts) if c and (m[1] or m[2])]
    return edits


def _digit_edits(text: str) -> tuple[list[Edit], list[Edit]]:
    """Spelled digits as digits: those in runs of two or more, and single ones next to digits."""
    runs: list[Edit] = []
    single: list[Edit] = []
    for m in _RUN.finditer(text):
        words = list(_WORDS.finditer(text, *m.span()))
        if m.start() and text[m.start() - 1].isalpha():  # the end of a longer word
            del words[0]
        if len(words) > 1:
            for before, w in zip([None, *words], words):
                if before:
                    runs.append((before.end(), w.start(), ""))
                runs.append((*w.span(), DIGITS[w[0]]))
        elif words:
            (start, end), = [w.span() for w in words]
            at = start
            while at and text[at - 1] in " ().-":
                at -= 1
            if at and text[at - 1] in "0123456789" or _DIGIT_NEXT.match(text, end):
                single.append((start, end, DIGITS[words[0][0]]))
    return runs, single


def _edited_spans(text: str, edits: list[Edit]) -> Iterator[tuple[Span, str]]:
    """Identifiers in the edited text, as spans of ``text``, and how they read."""
    out, places, done, size = [], [], 0, 0
    for start, end, new in edits:
        out += [text[done:start], new]
        size += start - done
        places.append(size)
        size += len(new)
        done = end
    edited = "".join([*out, text[done:]])

    def source(i: int) -> tuple[int, int]:
        k = bisect_right(places, i) - 1
        if k < 0:
            return i, i + 1
        start, end, new = edits[k]
        after = i - places[k] - len(new)
        return (start, end) if after < 0 else (end + after, end + after + 1)

    for kind, a, b in plain_spans(edited):
        yield (kind, source(a)[0], source(b - 1)[1]), edited[a:b]


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows, as spans of the source; none lies within another or a known one of its kind.

    Spelled digits may belong to a number or follow it, so the text is also read without them.
    """
    plain = text.translate(_LETTERS) if _FOREIGN.search(text) else text
    lower = plain.lower()
    if len(lower) != len(plain):  # a few letters have longer lower-case forms
        lower = "".join(c.lower()[0] for c in plain)
    marks, (runs, single) = _mark_edits(lower), _digit_edits(lower)
    readings = [marks] if marks or plain != text else []
    readings += [sorted(marks + runs)] if runs else []
    readings += [sorted(marks + runs + single)] if single else []
    found = {span for edits in readings for span, read in _edited_spans(plain, edits) if text[span[1]:span[2]] != read}
    own, ends = found.difference(known), dict.fromkeys(KINDS, 0)
    out = []
    for span in sorted(own.union(known), key=lambda s: (s[1], -s[2], s[0])) if own else ():
        kind, _, end = span
        if end > ends[kind]:
            ends[kind] = end
            if span in own:
                out.append(span)
    return out


def _in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in _in_order(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``; null texts hold none.

    Returns ``doc_id``, the counts of plain identifiers (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` (of their spans), ``spans`` (all, as
    kind:start:end in code points) and ``n_disguised``.
    """
    bounded_batches(docs.sparkSession)
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_disguised"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in slabs(batches):
            plain = [plain_spans(x) for x in texts]
            hidden = [disguised_spans(x, known) for x, known in zip(texts, plain)]
            counts = [pa.array([sum(k == kind for k, _, _ in spans) for spans in plain], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *counts, pa.array([hashlib.sha256(_written(x).encode()).hexdigest() for x in plain]),
                 pa.array([_written(x + y) for x, y in zip(plain, hidden)]), pa.array(map(len, hidden), pa.int64())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long")


def redact(text: str) -> str:
    """The text with every identifier replaced by its kind in brackets; overlapping ones are replaced together, by the kind of the first."""
    plain = plain_spans(text)
    out, done = [], 0
    for kind, start, end in _in_order(plain + disguised_spans(text, plain)):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


@F.arrow_udf(StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """``redact`` for a text column; null stays null."""
    return pa.array([None if x is None else redact(x) for x in texts.to_pylist()], pa.string())
