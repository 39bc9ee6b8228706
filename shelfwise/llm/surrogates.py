"""Replaces personal data by surrogates of the same type, gender, script and format.

A surrogate is made by a keyed permutation of the characters of one format, so
equal values get equal surrogates everywhere and different ones different ones.
What the permutation can't rule out (a surrogate that is a real value elsewhere,
or that two formats share) is found by comparing all values, and drawn again; after
a few draws with more characters, so that a full format never lacks a free one."""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfwise.llm.frames import without, written
from shelfwise.llm.text import text_slices

# Letters that may stand for each other: a surrogate keeps case, script, vowels and accents where they are.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "àáâäèéêëìíîïòóôöùúûü", "ÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ",
             "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
             "ãåæõøœąęėűů", "ÃÅÆÕØŒĄĘĖŰŮ", "çñßłšžčćńśźżřğş", "ÇÑŁŠŽČĆŃŚŹŻŘĞŞ", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
             "אבגדהוזחטיכלמנסעפצקרשת", "ךםןףץ", "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁", "伟芳娜敏静丽强磊军洋勇艳杰娟涛明超秀霞平刚桂英华文玉红建国"]
PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}
GROWS_AFTER = 1  # draws that keep a value's length


@cache
def _other_letters() -> dict[str, tuple[str, int]]:
    """The letters of all further scripts: each may stand for those of its script and case."""
    groups: dict[tuple, list[str]] = {}
    for c in map(chr, range(128, 0x32000)):
        if c.isalpha() and c not in PLACE:
            script = unicodedata.name(c, "").split(" ")[0]
            groups.setdefault((script, unicodedata.category(c), unicodedata.decomposition(c) == "", c > "\uffff"), []).append(c)
    return {c: (alphabet, i) for alphabet in map("".join, groups.values()) for i, c in enumerate(alphabet)}


def _place(c: str) -> tuple[str, int] | None:
    """The letters or digits that may stand for a character, and its place among them."""
    if c in PLACE or c < "\x80":
        return PLACE.get(c)
    if c.isdecimal():
        value = unicodedata.decimal(c)
        return "".join(chr(ord(c) - value + i) for i in range(10)), value
    return _other_letters().get(c) if c.isalpha() else None


def _longer(text: str, more: int) -> str:
    """Repeat the last character that can change, ``more`` times."""
    at = max((i for i, c in enumerate(text) if len((_place(c) or " ")[0]) > 1), default=None)
    return text + "a" * more if at is None else text[:at] + text[at] * more + text[at:]


# Titles and given names that tell the gender, in Latin and Cyrillic script.
TITLES = {"Mr": "m", "Sir": "m", "Herr": "m", "Monsieur": "m", "Señor": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f",
          "Madame": "f", "Mme": "f", "Señora": "f", "Dr": "", "Prof": "", "Господин": "m", "Госпожа": "f"}
GIVEN = {pool: names.split() for pool, names in {
    "m": "James John Robert Michael William David Richard Thomas Daniel Peter Hans Klaus Pierre Jean Louis Carlos Juan Miguel Pablo Diego "
         "Joseph Charles Christopher Matthew Anthony Steven Paul Andrew Joshua Kenneth Kevin Brian George Edward Ronald Timothy Jason "
         "Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick "
         "Frank Raymond Jack Dennis Jerry Tyler Aaron Henry Adam Nathan Arthur Oliver Simon Martin Stefan Andreas Wolfgang Jürgen "
         "Heinz Günter Uwe Dieter Helmut Matthias Sebastian Tobias Jacques François Philippe Alain Nicolas Antoine Julien Luc José "
         "Antonio Manuel Francisco Javier Luis Fernando Jorge Alberto Ricardo Marco Giovanni Giuseppe Ahmed Mohammed Omar Ali Rahul Amit",
    "f": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Anna Ursula Claire Marie Sophie Carmen Lucia Elena Isabel "
         "Rosa Nancy Lisa Betty Margaret Sandra Ashley Kimberly Emily Donna Michelle Carol Amanda Dorothy Melissa Deborah Stephanie Rebecca "
         "Sharon Laura Cynthia Kathleen Amy Angela Shirley Emma Brenda Pamela Nicole Helen Samantha Katherine Christine Rachel Carolyn "
         "Janet Catherine Maria Heather Diane Ruth Julie Olivia Joyce Virginia Victoria Kelly Lauren Christina Joan Evelyn Judith Alice "
         "Julia Sabine Petra Monika Birgit Ingrid Renate Helga Heike Katrin Isabelle Nathalie Sylvie Camille Juliette Hélène Ana Pilar "
         "Dolores Teresa Cristina Marta Beatriz Francesca Giulia Chiara Fatima Aisha Leila Priya Anjali",
    "mc": "Иван Пётр Сергей Алексей Дмитрий Николай Михаил Андрей Александр Владимир Юрий Виктор Олег Павел Игорь Максим Антон Борис",
    "fc": "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Людмила Галина Юлия Марина Дарья Ксения Вера Нина Алина",
}.items()}
_POOL = {name: pool for pool, names in GIVEN.items() for name in names}

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+")
NUMBER = re.compile(r"(?<![\w.])(?:(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w.]*\d)|(?P<account>\d(?:[ -]?\d){12,18})(?!\d)|"
                    r"(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\d))|"
                    r"(?P<phone2>\(\d{3}\) ?\d{3}[ .-]\d{4})(?!\d)")
_MARKS = "".join(c for c in map(chr, range(0x300, 0x2000)) if unicodedata.category(c)[0] == "M")
_LETTER = rf"(?:[^\W\d_]|[{_MARKS}])"
_WORD = rf"(?:[^\W\d_a-zà-ÿа-џ]{_LETTER}+|[\u3040-\u9fff\uac00-\ud7af])"
# A capitalised word and the ones behind it; initials may stand between.
CAPITALISED = re.compile(rf"(?P<first>[^\W\d_a-zà-ÿа-џ]{_LETTER}+)(?=(?P<dot>\.?) (?P<name>(?:[^\W\d_a-z]\. ){{0,3}}{_WORD})(?P<two> {_WORD})?)")
# People are also introduced by name.
INTRODUCED = re.compile(rf"(?:[Nn]ame is|[Ss]igned by|[Ww]ritten by|Dear|Name ist|m'appelle|[Mm]e llamo|зовут) "
                        rf"(?!(?:Sir|Madam|All|Customer|Friends?|Team|Colleagues?|{'|'.join(TITLES)})\b)(?P<name>{_WORD}(?: {_WORD})?)")
LETTERS = re.compile(rf"{_LETTER}+")
MAILBOX = re.compile(r"([^\W\d_]{2,})[._-]([^\W\d_]{2,})@")


def _names(text: str) -> Iterator[tuple[int, int, str]]:
    """Names after a title, from a common given name on, or after words that introduce a person."""
    for m in CAPITALISED.finditer(text):
        first, start = m["first"], m.start()
        if start and text[start - 1].isalnum():
            continue
        if first in TITLES:
            if m["name"] not in TITLES:
                yield m.start("name"), m.end("two") if m["two"] else m.end("name"), "name" + TITLES[first]
        elif first in _POOL and not m["dot"]:
            yield start, m.end("name"), "name"
    for m in INTRODUCED.finditer(text):
        yield m.start("name"), m.end("name"), "name"


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and type of each entity that its own form or the words before it show, in order; of overlapping ones the first."""
    found = [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)] if "@" in text else []
    found += [(m.start(), m.end(), m.lastgroup.rstrip("2")) for m in NUMBER.finditer(text)]
    found += _names(text)
    kept, end = [], 0
    for a, b, kind in sorted(found):
        if a >= end:
            kept.append((a, b, kind))
            end = b
    return kept


def find_values(text: str) -> list[tuple[int, int, str, list[tuple[str, str]]]]:
    """Start, end and type of each entity, and the values in it that get surrogates: of a name, each word.

    Once a person is found, each other mention of their surname or given name in the text is an entity as well."""
    entities, words = find_entities(text), {}
    for a, b, kind in entities:
        if kind.startswith("name"):
            *given, last = text[a:b].split(" ")
            words.update({g: "given" + kind[4:] for g in given if g[-1] != "."})
            words.setdefault(last, "last")
        elif kind == "email" and (m := MAILBOX.match(text, a)):
            one, two = m[1].capitalize(), m[2].capitalize()
            if f"{one} {two}" in text:
                words.setdefault(one, "given")
                words.setdefault(two, "last")
    capitals = {w.upper(): w for w in words}
    mentions = [(m.start(), m.end()) for m in LETTERS.finditer(text) if m[0] in words or m[0] in capitals] if words else []
    if unspaced := sorted((w for w in words if w[0] >= "\u2e80" and len(w) > 1), key=len, reverse=True):
        mentions += [m.span() for m in re.finditer("|".join(unspaced), text)]
    found, end = [], 0
    for a, b, kind in sorted([*entities, *((a, b, "~") for a, b in mentions)], key=lambda x: (x[0], x[2] == "~", -x[1])):
        if a < end:
            continue
        values = [(kind, text[a:b])]
        if kind == "~" or kind.startswith("name"):
            values = [("initial", w) if w[-1] == "." else (words[capitals.get(w, w)], capitals.get(w, w)) for w in text[a:b].split(" ")]
            kind = "name"
            if found and found[-1][2] == "name" and text[found[-1][1]:a] == " ":
                a, _, _, before = found.pop()
                values = before + values
        found.append((a, b, kind, values))
        end = b
    return found


class Surrogates:
    """Keyed surrogates; another ``draw`` gives another permutation."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()
        self.orders: dict[str, dict[str, str]] = {}

    def _stream(self, *parts: object) -> bytes:
        return hashlib.blake2b("\x1f".join(map(str, parts)).encode(), key=self.key).digest()

    def _permute(self, values: list[int], sizes: list[int], label: str) -> list[int]:
        """Shift each half of the values by amounts that the other half decides; this can be undone, so no two
        inputs of one format give the same output."""
        values = list(values)
        for turn in range(6):
            fixed, moved = values[turn % 2::2], range(1 - turn % 2, len(values), 2)
            for n, i in enumerate(moved):
                if n % 16 == 0:
                    stream = self._stream(label, sizes, turn, n, fixed)
                values[i] = (values[i] + int.from_bytes(stream[n % 16 * 4:n % 16 * 4 + 4], "big")) % sizes[i]
        return values

    def characters(self, text: str, label: str, draw: int = 0) -> str:
        text, label = _longer(text, max(0, draw - GROWS_AFTER)), f"{label}{draw}"
        places = [(i, *found) for i, c in enumerate(text) if (found := _place(c))]
        out = list(text)
        moved = self._permute([n for *_, n in places], [len(a) for _, a, _ in places], label)
        for (i, alphabet, _), n in zip(places, moved):
            out[i] = alphabet[n]
        return "".join(out)

    def of(self, value: str, kind: str, draw: int = 0) -> str:
        if kind == "email":
            local, domain = value.split("@", 1)
            site, top = domain.rsplit(".", 1)
            return f"{self.characters(local, 'local', draw)}@{self.characters(site, 'site')}.{top}"
        if kind == "ip":
            octets = [int(x) for x in value.split(".")]
            if max(octets) < 256:
                return ".".join(map(str, self._permute(octets, [256] * 4, f"ip{draw}")))
        if value in _POOL:
            return self._next(value)
        if kind.startswith("given"):
            return self._given(value, kind[5:], draw)
        head = re.match(r"\+\d{1,3}(?=[ .(-])", value)  # the country stays
        start = head.end() if head else 0
        return value[:start] + self.characters(value[start:], kind, draw)

    def _next(self, name: str) -> str:
        """A common given name's successor in a keyed order of its kind, so that different ones stay different."""
        pool = _POOL[name]
        if pool not in self.orders:
            order = sorted(GIVEN[pool], key=lambda n: self._stream("order", n))
            self.orders[pool] = dict(zip(order, order[1:] + order[:1]))
        return self.orders[pool][name]

    def _given(self, name: str, gender: str, draw: int) -> str:
        """Another given name: a double one of the same gender, or letters where the script has no list of names."""
        script = unicodedata.name(name[0], "").split(" ")[0]
        if script not in ("LATIN", "CYRILLIC"):
            return self.characters(name, "given", draw)
        names = GIVEN[(gender or "mf"[self._stream("gender", name)[0] % 2]) + ("c" if script == "CYRILLIC" else "")]
        return "-".join(names[int.from_bytes(self._stream("given", name, draw, i)[:4], "big") % len(names)] for i in range(2 + draw // 2))

    def replace(self, text: str, values: list[tuple[str, str]], redrawn: dict[str, str]) -> str:
        """The surrogate of an entity with these values; ``redrawn`` has those that differ from the first draw."""
        new = " ".join(redrawn.get(f"{kind} {value}") or self.of(value, kind) for kind, value in values)
        return new.upper() if text.isupper() and not "".join(v for _, v in values).isupper() else new


def _own(kind: str, value: str) -> bool:
    """Whether a value's surrogate must be its alone: not so for initials; common given names never meet."""
    return kind != "initial" and value not in _POOL


def _redrawn(docs: DataFrame, key: bytes, text: str) -> DataFrame | None:
    """Values whose first surrogate is taken, with one that isn't; None if there are none."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, text):
            found = {v for t in texts.rows.column(text).to_pylist() if t for *_, values in find_values(t) for v in values if _own(*v)}
            yield pa.record_batch({"kind": pa.array([k for k, _ in found], pa.string()), "value": pa.array([v for _, v in found], pa.string())})

    def draw(number: int):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            surrogates = Surrogates(key)
            for batch in batches:
                pairs = zip(batch.column("kind").to_pylist(), batch.column("value").to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.select(["kind", "value"]).columns,
                                                  pa.array([surrogates.of(v, k, number) for k, v in pairs], pa.string())],
                                                 names=["kind", "value", "surrogate"])
        return run

    schema = "kind string, value string, surrogate string"
    values = written(docs.select(text).mapInArrow(collect, "kind string, value string")
                     .distinct(), "entities")
    drawn, number = written(values.mapInArrow(draw(0), schema), "surrogates"), 0
    fixed = None
    while True:
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("owner"))
        real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        taken = (drawn.join(first, "surrogate").join(real, "surrogate", "left")
                 .where((F.col("owner") != F.struct("kind", "value")) | F.col("real") | F.col("surrogate").isin(list(_POOL))).select("kind", "value"))
        taken = written(taken, "taken")
        if taken.isEmpty():
            return fixed
        number += 1
        again = written(taken.mapInArrow(draw(number), schema), "surrogates")
        drawn = written(drawn.join(taken, ["kind", "value"], "left_anti").unionByName(again), "surrogates")
        fixed = again if fixed is None else written(fixed.join(taken, ["kind", "value"], "left_anti").unionByName(again), "redrawn")


def replace_personal_data(docs: DataFrame, key: bytes, text: str = "text", name: str = "doc_id") -> DataFrame:
    """Replace e-mail addresses, phone and account numbers, IP addresses and people's names in each text.

    ``key`` is a secret: the same key gives the same surrogates in every run.
    ``entities`` is added and lists type and surrogate of each replacement, in
    order. Names are found by a title, a common given name, words that introduce
    a person or an e-mail address made of them, and then wherever the text has
    their surname or given name again. Every row stays; null texts stay null, texts without entities are unchanged, and
    repeated rows are treated alike. A column named ``entities`` is replaced."""
    docs = without(docs, ["entities"])
    columns, fixed = docs.columns, _redrawn(docs, key, text)
    source, redrawn = docs, fixed is not None
    if redrawn:
        # Texts that hold a redrawn value get it alongside; the others don't need to know.
        def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in text_slices(batches, text):
                rows = zip(texts.rows.column("version").to_pylist(), texts.rows.column(text).to_pylist())
                found = {(v, *x) for v, t in rows if t for *_, values in find_values(t) for x in values if _own(*x)}
                yield pa.record_batch({"version": pa.array([v for v, *_ in found], pa.int64()), "kind": pa.array([k for _, k, _ in found], pa.string()),
                                       "value": pa.array([x for *_, x in found], pa.string())})

        held = docs.select(F.xxhash64(text).alias("version"), text).mapInArrow(places, "version long, kind string, value string")
        held = held.join(fixed, ["kind", "value"]).groupBy("version").agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws(" ", "kind", "value"), "surrogate"))).alias("redrawn"))
        source = docs.withColumn("version", F.xxhash64(text)).join(held, "version", "left").select(*columns, "redrawn")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        for part in text_slices(batches, text):
            texts = part.rows.column(text).to_pylist()
            known = part.rows.column("redrawn").to_pylist() if redrawn else [None] * len(texts)
            new, lists = [], []
            for t, own in zip(texts, known):
                own, out, end, entities = dict(own or ()), [], 0, []
                for a, b, kind, values in find_values(t) if t else ():
                    surrogate = surrogates.replace(t[a:b], values, own)
                    out += [t[end:a], surrogate]
                    entities.append({"type": kind, "surrogate": surrogate})
                    end = b
                new.append("".join([*out, t[end:]]) if entities else t)
                lists.append(entities)
            found = pa.array(lists, pa.list_(pa.struct([("type", pa.string()), ("surrogate", pa.string())])))
            yield pa.RecordBatch.from_arrays([*(pa.array(new, pa.string()) if c == text else part.rows.column(c) for c in columns), found],
                                             names=[*columns, "entities"])

    added = StructType.fromDDL("entities array<struct<type string, surrogate string>>")
    return source.mapInArrow(run, StructType([*docs.schema, *added]))
