"""Personal data replaced by keyed surrogates of the same kind.

Each distinct value gets one surrogate, so mentions of one person or account stay linked, and different
values get different ones: after each round of proposals, those that were given twice, or that someone
in the corpus really bears, are drawn anew.  Surrogates keep the value's format (digits stay digits,
cards keep a valid check digit), and names keep gender and script.
"""

from __future__ import annotations

import hashlib
import hmac
import ipaddress
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.llm.decontaminate import hash_filter, in_filter
from ticketscope.llm.frames import attach, stored, text_key

# Titles that tell the gender, and those that don't.
NEUTRAL = "Dr|Prof|Professor|Docteur|Doctor|Profesor|Δρ|Доктор"
MALE, FEMALE = "Mr|Herr|Sr|Señor|M|Monsieur|Κύριος|Господин", "Mrs|Ms|Miss|Frau|Sra|Señora|Mme|Madame|Κυρία|Госпожа"
FOUND = re.compile(
    r"(?P<email>[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))"
    r"|(?P<ipv6>(?<![\w:.])(?=[a-fA-F:]*\d)(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![\w:]))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<phone>\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3}[ -]?\d{4}(?!\d)"
    r"|\+\d(?:[ ./()-]{0,3}\d){7,14}(?!\d))"
    r"|(?P<card>(?<!\d)(?:\d{16}|\d{4}(?:[ -]\d{4}){3})(?!\d))"
    r"|(?P<other_card>(?<![\w.,-])[2-6]\d{3}(?:[ -]?\d){9,15}(?![\w-]))"
    # Without a country code: (212) 555-0100, 212-555-0100, and 020 7946 0958, but no dates.
    r"|(?P<national>(?<![\w.,+-])(?:\(\d{2,5}\)[ -]?\d{2,4}(?:[ -]?\d{2,4}){1,3}|\d{3}(?P<gap>[-. ])\d{3}(?P=gap)\d{4}"
    r"|(?!\d\d[-/ ]\d\d[-/ ]\d{4}\b)0\d{1,4}[ /-]\d{2,4}(?:[ -]?\d{2,4}){1,3})(?![\w-]))"
    r"|(?P<secret>(?<![A-Za-z0-9])(?=[a-fA-F]*\d)[0-9a-fA-F]{32,128}(?![A-Za-z0-9]))"
    r"|(?P<token>(?<![A-Za-z0-9])(?:(?:sk|pk|rk|gh[opsu]|github_pat|glpat|xox[abp]|hf|AKIA|AIza)(?=[\w-]*\d)[\w-]{16,}"
    r"|(?=[A-Za-z]*\d)(?=[A-Z0-9]*[a-z])(?=[a-z0-9]*[A-Z])[A-Za-z0-9]{24,})(?![A-Za-z0-9]))"
    rf"|\b(?P<title>{MALE}|{FEMALE}|{NEUTRAL})\.? (?P<name>[^\W\d_]+(?: (?=[^\W\d_a-zа-яα-ω])[^\W\d_]+)?)"
)
SAME_KIND = {"other_card": "card", "national": "phone"}
NAME_KINDS = ("male", "female", "given", "family")
# Every text with a match has one of these; the others are passed on unread.
HINT = rf"[0-9@]|\b({MALE}|{FEMALE}|{NEUTRAL})\.? "

# Names to draw from, by script and gender; the last entry of each script has family names.  Latin ones are made of
# a beginning and an ending, so there are many.
BEGINNINGS = "Ash Bar Cal Dal Els Far Hal Kel Lang Mar Nor Ost Pres Rad Sel Thorn Wal Win".split()
ENDINGS = "berg bury dale feld ford gate ley man mont ner ridge ser stone ton well wood".split()
NAMES = {
    "latin": (
        "James Peter Martin Daniel Thomas David Simon Victor Oscar Adam Felix Hugo".split(),
        "Anna Clara Laura Julia Emma Nora Alice Sarah Helen Marie Vera Olivia".split(),
        [a + b for a in BEGINNINGS for b in ENDINGS],
    ),
    "greek": ("Νίκος Γιώργος Πέτρος Ανδρέας".split(), "Ελένη Μαρία Άννα Σοφία".split(), "Παππάς Νικολάου Γεωργίου Δήμου".split()),
    "cyrillic": ("Иван Пётр Олег Борис".split(), "Анна Ольга Мария Вера".split(), "Орлов Волков Зайцев Морозов".split()),
}


def _script(name: str) -> str:
    return "greek" if "Ͱ" <= name[0] <= "Ͽ" else "cyrillic" if "Ѐ" <= name[0] <= "ӿ" else "latin"


def mentions(text: str) -> list[tuple[str, str, int, int]]:
    """(kind, canonical value, start, end) of each entity, in order.

    Case and separators do not tell values apart.  A full name is two entities, so that a family name
    alone stays linked to it; given names are of the kind male or female after such a title, otherwise given.  Names that
    the text has after a title are found in the rest of it without one, too.
    """
    found, names = [], {}
    for match in FOUND.finditer(text):
        kind = "national" if match["national"] else match.lastgroup
        if kind != "name":
            value = _canonical(kind, match[0])
            if value:
                found.append((SAME_KIND.get(kind, kind), value, *match.span()))
            continue
        titles = {"male": MALE, "female": FEMALE, "given": NEUTRAL}
        gender = next(kind for kind, names_of in titles.items() if re.fullmatch(names_of, match["title"]))
        start, parts = match.start("name"), match["name"].split(" ")
        for part, own in zip(parts, [gender, "family"] if len(parts) == 2 else ["family"]):
            found.append((own, part.lower(), start, start + len(part)))
            names.setdefault(part, own)
            start += len(part) + 1
    forms = {form: (own, part.lower()) for part, own in names.items() for form in (part.upper(), part) if len(part) > 1}
    if sum(text.count(form) for form in forms) > sum(kind in NAME_KINDS for kind, *_ in found):
        taken = {at for _, _, start, end, in found for at in range(start, end)}
        for match in re.finditer(r"[^\W\d_]+", text):
            if match[0] in forms and match.start() not in taken:
                found.append((*forms[match[0]], *match.span()))
        found.sort(key=lambda mention: mention[2])
    return found


def _canonical(kind: str, found: str) -> str | None:
    """The value without case and separators, or None if its check digits or length rule it out."""
    if kind == "token":
        return found
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(found))
        except ValueError:
            return None
    if kind == "iban":
        value = found.replace(" ", "").lower()
        return value if _iban_rest(value[4:] + value[:4]) == 1 else None
    if kind not in ("phone", "card", "other_card", "national"):
        return found.lower()
    digits = re.sub(r"\D", "", found)
    if kind == "other_card" and _check_digit(digits[:-1]) != digits[-1] or kind == "national" and not 9 <= len(digits) <= 13:
        return None
    return digits


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _like(value: str, digest: bytes) -> str:
    """Other letters and digits in the places of those of `value`."""
    kinds = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    drawn = hashlib.shake_256(digest).digest(len(value))
    return "".join(next((k[b % len(k)] for k in kinds if c in k), c) for c, b in zip(value, drawn))


def _check_digit(digits: str) -> str:
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def propose(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The surrogate of a canonical value: the same for the same key and attempt."""
    digest = hmac.new(key, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha512).digest()
    number = int.from_bytes(digest, "big")
    if kind == "ip":
        return ".".join(str(1 + b % 254) for b in digest[:4])
    if kind == "phone":
        return value[:-7] + "555" + f"{number % 10**4:04d}" if attempt < 8 else value[:-7] + f"{number % 10**7:07d}"
    if kind == "card":
        size = len(value) - 2
        body = value[0] + f"{number % 10**size:0{size}d}"
        valid = _check_digit(value[:-1]) == value[-1]
        return body + (_check_digit(body) if valid else str((int(_check_digit(body)) + 1 + number % 9) % 10))
    if kind == "ipv6":
        return str(ipaddress.IPv6Address((0x20010DB8 << 96) + number % 2**96))
    if kind == "iban":
        body = _like(value[4:], digest)
        return f"{value[:2]}{98 - _iban_rest(body + value[:2] + '00'):02d}{body}"
    if kind == "token":
        return _like(value, digest)
    if kind == "secret":
        return (digest.hex())[: len(value)]
    if kind == "email":
        local = "".join("bcdfghklmnprstvz"[b >> 4] + "aeiou"[b % 5] for b in digest[:6])
        return f"{local}.{number % 1000:03d}@example.{('com', 'net', 'org')[number % 3]}"
    male, female, family = NAMES[_script(value)]
    names = {"male": male, "female": female, "given": male + female, "family": family}[kind]
    # Later attempts combine more names, so there are always enough.
    drawn = (int.from_bytes(digest[i : i + 2], "big") for i in range(0, 2 + 2 * (attempt // 4), 2))
    return "-".join(names[n % len(names)] for n in drawn).lower()


def render(surrogate: str, kind: str, original: str) -> str:
    """The surrogate in the format of the mention it replaces."""
    if kind in ("phone", "card"):
        digits = iter(surrogate)
        return re.sub(r"\d", lambda _: next(digits), original)
    if kind == "iban":
        signs = iter(surrogate.upper())
        return re.sub(r"\w", lambda _: next(signs), original)
    if kind == "token":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    return surrogate.title() if kind in NAME_KINDS else surrogate


def surrogate_table(values: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value): no two of a kind share a surrogate."""

    def draw(batches):
        for b in batches:
            yield b.assign(surrogate=[propose(*row, key) for row in zip(b.kind, b.value, b.attempt)])

    settled, attempt = None, 0
    open_values = values.select("kind", "value")
    real = values.select("kind", F.col("value").alias("surrogate"))
    while True:
        drawn = open_values.withColumn("attempt", F.lit(attempt)).mapInPandas(
            draw, "kind string, value string, attempt int, surrogate string"
        )
        drawn = stored(drawn.select("kind", "value", "surrogate"), "surrogates-drawn")
        free = drawn.join(real, ["kind", "surrogate"], "left_anti")
        if settled is not None:
            free = free.join(settled.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        won = free.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).select("kind", "value", "surrogate")
        settled = stored(won if settled is None else settled.unionByName(won), "surrogates")
        open_values = drawn.join(settled, ["kind", "value"], "left_anti").select("kind", "value")
        if open_values.isEmpty():
            return settled
        attempt += 1


def replace_personal_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc` (the row as a struct), `safe_text` with surrogates, and `n_replaced` mentions.

    The same key gives the same surrogates.  Texts without personal data, null and empty ones included,
    are returned as they are, and with few exceptions they are not shuffled.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))

    def found(batches):
        for b in batches:
            out = [(i, k, *m[:2]) for i, k, t in zip(b.id, b.text_key, b.text) for m in mentions(t)]
            yield pd.DataFrame(out, columns=["id", "text_key", "kind", "value"]).drop_duplicates()

    kind_of_id = rows.schema["id"].dataType.simpleString()
    entities = stored(
        rows.where(hinted)
        .select(F.col("id"), text_key(F.col("text")).alias("text_key"), "text")
        .mapInPandas(found, f"id {kind_of_id}, text_key long, kind string, value string")
        .withColumn("entity", F.concat_ws(":", "kind", "value")),
        "entities",
    )
    counts = entities.groupBy("entity", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    table = stored(counts.join(surrogate_table(counts, key), ["kind", "value"]).select("entity", "n", "surrogate"), "surrogate-table")
    known = (
        attach(entities.select("id", "text_key", "entity"), table, "entity", "n", ["id", "text_key"])
        .groupBy(F.col("id").alias("own_id"), F.col("text_key").alias("own_key"))
        .agg(F.map_from_entries(F.collect_set(F.struct("entity", "surrogate"))).alias("known"))
    )

    @F.udf("struct<text:string,n:int>")
    def replace(text, surrogates):
        out, at, n = [], 0, 0
        for kind, value, start, end in mentions(text):
            out += [text[at:start], render(surrogates[f"{kind}:{value}"], kind, text[start:end])]
            at, n = end, n + 1
        return "".join([*out, text[at:]]), n

    concerned = docs.sparkSession.sparkContext.broadcast(hash_filter(entities.select(F.col("text_key").alias("hash"))))

    @F.arrow_udf("boolean")
    def may_have_some(keys: pa.Array) -> pa.Array:
        return pa.array(in_filter(concerned.value, keys.to_numpy().view(np.uint64)))

    rows = rows.withColumn("concerned", F.when(hinted, may_have_some(text_key(F.col("text")))).otherwise(F.lit(False)))
    same = F.col("id").eqNullSafe(F.col("own_id")) & (text_key(F.col("text")) == F.col("own_key"))
    joined = rows.where("concerned").join(known, same, "left")
    changed = joined.where("known is not null").select("doc", replace("text", "known").alias("new"))
    plain = F.lit(0).alias("n_replaced")
    return (
        rows.where("not concerned")
        .select("doc", F.col("text").alias("safe_text"), plain)
        .unionByName(joined.where("known is null").select("doc", F.col("text").alias("safe_text"), plain))
        .unionByName(changed.select("doc", F.col("new.text").alias("safe_text"), F.col("new.n").alias("n_replaced")))
    )
