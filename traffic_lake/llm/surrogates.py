"""Replace personal data in texts by made-up data of the same kind.

E-mail addresses, phone and card numbers, IPv4 addresses, access tokens and
persons named with a title get a surrogate drawn from a keyed digest of the
entity.  Access tokens are long hexadecimal numbers, those that start like a
well-known service's, and mixed letters and digits after words like "token" or "key".
A surrogate keeps the format: digits stay digits, letters keep case and
script, marks and the start of tokens stay in place, titles stay and given names match their gender.
The same entity has the same surrogate in every document, also if written in
other case or, for numbers, with other separators.  A check over all distinct
entities draws anew wherever two of them would share a surrogate or a surrogate
would be someone else's real data.

All of it is DataFrame and SQL expressions.  Null texts stay null.  Names
without a title are not found.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored

#: What may stand between the parts of a phone number of usual grouping, and between any two digits of one.
_GAP = r"[^\p{L}\p{N}\n]{1,6}"
_MARKS = r"[ \u00A0./()\-]{0,3}"
#: How access tokens of well-known services start.
PREFIXES = (
    r"gh[opsur]_|github_pat_|glpat-|A[KS]IA(?=[0-9A-Z]{16}(?![0-9A-Za-z]))|AIza|[prs]k[_\-](?:live[_\-]|test[_\-]|proj-|ant-)?|xox[a-z]-|xapp-"
    r"|hf_|npm_|pypi-|dop_v1_|shp(?:at|ca|pa|ss)_|whsec_|ya29\.|SG\.|eyJ"
)
#: Words before a secret, with what may stand between.
_SAID = r"(?i:token|key|secret|passwd|password|bearer)s?(?:[^\p{L}\p{N}\n]{1,4}(?i:is|was|id|value))?[^\p{L}\p{N}\n]{1,5}"
TITLES = {
    "f": r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Г-жа",
    "m": r"Mr|Herr|Monsieur|Señor|Sr|Господин|Г-н",
}
#: Never goes back into a part it has read, so that long words and addresses take time in proportion and no stack.
MAIL = r"(?<![._%+\-])[\p{L}\p{N}._%+\-]++@[\p{L}\p{N}\-]++(?:\.[\p{L}\p{N}\-]++)++"
SECRETS = (
    r"[0-9a-fA-F]{32,}(?![\p{L}\p{N}])",
    rf"(?:{PREFIXES})(?=[A-Za-z_.\-]*[0-9])[A-Za-z0-9_\-]{{16,}}(?:\.[A-Za-z0-9_\-]{{8,}})*(?![\p{{L}}\p{{N}}])",
    rf"(?=[A-Za-z_+/\-]*[0-9])(?=[0-9_+/\-]*[A-Za-z])(?<={_SAID})[A-Za-z0-9_+/\-]{{8,}}={{0,2}}(?![\p{{L}}\p{{N}}])",
)
NUMBERS = (
    r"(?<!\.)\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}])",
    r"\d{4}(?:[ \-]?\d{4}){2}[ \-]?\d{1,7}(?![\p{L}\p{N}])",
    r"\(?\d{3}(?:\) ?|[ \u00A0.\-])\d{3}[ \u00A0.\-]\d{4}(?![\p{L}\p{N}])",
    # National numbers start with 0 and an area code; dates like 01.02.2024 and the end of 1 000 000 000 do too.
    rf"(?<!\d[ \u00A0.])(?=\(?0\d{{1,4}}[ \u00A0./)\-])(?!\d\d[./\-]\d\d[./\-]\d{{4}}(?!\d))\(?0(?:{_MARKS}\d){{8,12}}(?![\p{{L}}\p{{N}}])",
)
PERSON = rf"(?:{TITLES['f']}|{TITLES['m']})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
#: Phone numbers with a country code, after their plus sign, which may stand anywhere.
INTERNATIONAL = (
    rf"1(?:{_MARKS}\d){{10}}(?![\p{{L}}\p{{N}}])",
    rf"[2-9](?:{_MARKS}\d){{7,14}}(?![\p{{L}}\p{{N}}])",
    rf"\d{{1,3}}{_GAP}\d{{2,4}}{_GAP}\d{{3,4}}(?:{_GAP}\d{{2,4}})?(?![\p{{L}}\p{{N}}])",
)
_INITIALS = "".join(sorted({title[0] for titles in TITLES.values() for title in titles.split("|")}))
#: An entity is tried at every character of a text, and most of those stand inside a word or start a plain one.
#: So what several patterns have in common is asked once, before them: that no word goes on here, that there is
#: room for a secret, that a number or a title may start.
ENTITY = (
    rf"(?<![\p{{L}}\p{{N}}])(?:{MAIL}|(?=[A-Za-z0-9_+/.\-]{{8}})(?:{'|'.join(SECRETS)})|(?=[\d(])(?:{'|'.join(NUMBERS)})|(?=[{_INITIALS}]){PERSON})"
    rf"|\+(?:{'|'.join(INTERNATIONAL)})"
)
#: Country codes of phone numbers; those not listed have three digits.
COUNTRY = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Given names by gender and script.
GIVEN = {
    ("f", "latin"): "Alma Berta Clara Dora Elena Flora Greta Helga Irma Julia Karla Laura Marta Nora Olga Paula",
    ("m", "latin"): "Anton Bruno Carlo David Emil Felix Georg Hugo Ivan Jakob Karl Leon Marco Nils Oskar Pablo",
    ("f", "cyrillic"): "Алла Вера Дарья Елена Зоя Инна Лариса Марина Нина Ольга Полина Раиса Софья Тамара Юлия Яна",
    ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Леонид Максим Никита Олег Павел Роман Семён Юрий",
}
LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя", "greek": "αβγδεζηθικλμνξοπρστυφχψω"}


def _sql(text: str) -> str:
    """``text`` as a raw SQL string."""
    return "r'" + text + "'"


def _canonical(entity: str) -> str:
    """What makes two mentions the same entity: the digits of a number, else the text in lower case without its title."""
    titles = _sql(rf"^(?:{TITLES['f']}|{TITLES['m']})\.? ")
    numeric = _sql(r"^\P{L}+$")
    address = _sql(r"^\d+(\.\d+){3}$")
    return f"""if({entity} rlike {numeric} and not {entity} rlike {address}, regexp_replace({entity}, {_sql(r'[^0-9]')}, ''),
        lower(regexp_replace({entity}, {titles}, '')))"""


def _byte(digest: str, at: str) -> str:
    """A number from 0 to 255 out of a digest, for place ``at``."""
    return f"cast(conv(substring({digest}, 1 + 2 * pmod({at}, 64), 2), 16, 10) as int)"


def _scrambled(text: str, digest: str) -> str:
    """``text`` with every digit and letter exchanged for another of its kind; a country code stays.

    What holds for the whole text is worked out once and carried along from character to character.
    """
    byte = _byte("s.digest", "s.k")

    def letter(alphabet: str) -> str:
        drawn = f"substring('{alphabet}', 1 + pmod({byte}, {len(alphabet)}), 1)"
        return f"if(ch = lower(ch), {drawn}, upper({drawn}))"

    new = f"""case when ch rlike '[0-9]' then if(s.k < s.code, ch, cast(pmod({byte}, 10) as string))
        when s.hexadecimal then {letter('abcdef')}
        when ch rlike {_sql(r'\p{IsCyrillic}')} then {letter(LETTERS['cyrillic'])}
        when ch rlike {_sql(r'\p{IsGreek}')} then {letter(LETTERS['greek'])}
        when ch rlike {_sql(r'\p{L}')} then {letter(LETTERS['latin'])} else ch end"""
    start = f"""struct(0 as k, '' as out, {text} rlike '^[0-9a-fA-F]+$' as hexadecimal,
        length(regexp_extract({text}, {_sql(COUNTRY)}, 1)) as code, {digest} as digest)"""
    counted = f"s.k + int(ch rlike {_sql(r'[\p{L}\p{N}]')})"
    step = f"struct({counted} as k, concat(s.out, {new}) as out, s.hexadecimal as hexadecimal, s.code as code, s.digest as digest)"
    return f"aggregate(split({text}, ''), {start}, (s, ch) -> {step}, s -> s.out)"


def surrogate(entity: str, attempt: str, key: str) -> str:
    """SQL for the surrogate of an entity; each attempt draws another one."""

    def digest(text: str, drawn: str = attempt) -> str:
        return f"sha2(concat_ws(':', {_sql(key)}, {drawn}, {text}), 512)"

    whole = digest(_canonical(entity))
    # Short names are few: from the fourth redraw on, surrogates grow by a letter each time, so that one is always free.
    longer = f"substring(translate({whole}, '0123456789', 'ghijklmnop'), 1, greatest(0, int({attempt}) - 3))"
    domain = f"substring_index({entity}, '@', -1)"
    name = f"substring({domain}, 1, length({domain}) - length(substring_index({domain}, '.', -1)))"
    mail = f"""concat({_scrambled(f"substring_index({entity}, '@', 1)", whole)}, {longer}, '@', {_scrambled(name, digest(f'lower({domain})', "'0'"))},
        substring_index({domain}, '.', -1))"""
    address = f"concat_ws('.', {', '.join(f'1 + pmod({_byte(whole, str(k))}, {223 if k == 0 else 254})' for k in range(4))})"
    family = f"substring_index({entity}, ' ', -1)"
    given = f"split({entity}, ' ')[1]"

    def listed(gender: str) -> str:
        names = {script: f"split('{GIVEN[gender, script]}', ' ')[pmod({_byte(whole, '0')}, 16)]" for script in ("latin", "cyrillic")}
        return f"if({given} rlike {_sql(r'\p{IsCyrillic}')}, {names['cyrillic']}, {names['latin']})"

    first = f"case when int({attempt}) > 3 then concat({_scrambled(given, whole)}, {longer}) when {entity} rlike {_sql('^(?:' + TITLES['f'] + ')[. ]')} then {listed('f')} else {listed('m')} end"
    person = f"""concat_ws(' ', split({entity}, ' ')[0], if(size(split({entity}, ' ')) > 2, {first}, null),
        concat({_scrambled(family, digest(f'lower({family})', f"if(size(split({entity}, ' ')) > 2, '0', {attempt})"))},
            if(size(split({entity}, ' ')) > 2, '', {longer})))"""
    start = f"regexp_extract({entity}, {_sql(f'^(?:{PREFIXES})')}, 0)"
    token = f"concat({start}, {_scrambled(f'substring({entity}, 1 + length({start}))', whole)})"
    return f"""case when {entity} like '%@%' then {mail} when {entity} rlike {_sql(r'^\d+(\.\d+){3}$')} then {address}
        when {entity} like '% %' and {entity} rlike {_sql(r'^\p{L}')} then {person}
        when {entity} rlike {_sql(f'^(?:{PREFIXES})')} then {token} else {_scrambled(entity, whole)} end"""


def redrawn(docs: DataFrame, key: str) -> DataFrame:
    """(same, attempt) for the entities, by canonical form, whose first surrogate is taken."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("entity")).distinct()
    found = found.groupBy(F.expr(_canonical("entity")).alias("same")).agg(F.min("entity").alias("entity"))
    now = stored(found.withColumn("attempt", F.lit(0)).withColumn("drawn", F.expr(surrogate("entity", "'0'", key))), "entities")
    while True:
        drawn = now.withColumn("new", F.expr(_canonical("drawn")))
        owners = drawn.groupBy("new").agg(F.min(F.struct("attempt", "same")).alias("owner"))
        real = now.select(F.col("same").alias("new"), F.lit(True).alias("real"))
        checked = drawn.join(owners, "new").join(real, "new", "left")
        checked = checked.withColumn("taken", F.coalesce("real", F.lit(False)) | (F.col("owner.same") != F.col("same")))
        checked = stored(checked.select("same", "entity", "attempt", "drawn", "taken"), "checked-entities")
        if checked.where("taken").isEmpty():
            return now.where("attempt > 0").select("same", "attempt")
        attempt = F.col("attempt") + F.col("taken").cast("int")
        again = checked.select("same", "entity", attempt.alias("attempt"), "drawn", "taken")
        anew = F.when(F.col("taken"), F.expr(surrogate("entity", "cast(attempt as string)", key))).otherwise(F.col("drawn"))
        now = stored(again.select("same", "entity", "attempt", anew.alias("drawn")), "entities")


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in ``text``; all other columns and rows stay as they are.

    ``key`` decides the surrogates: keep it secret, and the same for texts that
    are to agree with each other.
    """
    key = hashlib.sha256(key.encode()).hexdigest()  # any key is then safe inside SQL, and no plan shows it
    again = redrawn(docs, key)
    matches = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    if again.isEmpty():
        listed = docs.withColumn("_again", F.lit(None).cast("map<string, int>"))
    else:
        # Texts are told apart by their hash, so that ids may repeat or be null.
        hashed = docs.withColumn("_text", F.xxhash64("text"))
        mentions = hashed.select("_text", F.explode(matches).alias("entity")).select("_text", F.expr(_canonical("entity")).alias("same")).distinct()
        own = mentions.join(again, "same").groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("same", "attempt"))).alias("_again"))
        listed = hashed.join(own, "_text", "left")
    attempt = f"cast(coalesce(try_element_at(_again, {_canonical('m')}), 0) as string)"
    parts = listed.withColumn("_found", matches)
    replaced = F.expr(f"transform(_found, m -> {surrogate('m', attempt, key)})")
    gaps = F.split("text", ENTITY, -1)
    joined = F.array_join(F.zip_with(gaps, F.concat(replaced, F.array(F.lit(""))), lambda gap, new: F.concat(gap, new)), "")
    return parts.withColumn("text", F.when(F.size("_found") > 0, joined).otherwise(F.col("text"))).select(*docs.columns)
