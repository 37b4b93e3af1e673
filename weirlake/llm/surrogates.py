"""Generate keyed, format-preserving, collision-free surrogates for PII."""

import hmac
import itertools
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    conv,
    get,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_instr,
    regexp_replace,
    regexp_substr,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from weirlake.llm.cluster import checkpoint
from weirlake.storage.scratch import discard

# Substituting within the same alphabet preserves script, case and the vowel/consonant pattern.
_LOWER_CASE_ALPHABETS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çćčđłńňñřśšźżž",
    "аеёиоуыэюяєії",
    "бвгджзйклмнпрстфхцчшщ",
    "ъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_DIGITS = "0123456789"
_ALPHABETS = (
    _DIGITS,
    *_LOWER_CASE_ALPHABETS,
    *map(str.upper, _LOWER_CASE_ALPHABETS),
    "ς",
)
_HEX_ALPHABETS = (_DIGITS, "abcdef", "ABCDEF")

# Street types, which follow the street name in English and precede it in French.
STREET_SUFFIXES = "Avenue|Boulevard|Lane|Road|Street|Terrace|Ave|Blvd|Rd"
STREET_PREFIXES = (
    "(?:allée|avenue|boulevard|chemin|impasse|quai|rue)(?: de la| des| de| du)?"
)

# After this many collisions, treat the format as saturated and add a character to the surrogate.
_ATTEMPTS_PER_LENGTH = 4
_MAX_IP_ADDRESS_ATTEMPTS = 32


def assign_surrogates(entities_df: DataFrame, secret_key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``value``.

    Surrogates are derived from the key and the value, so they are stable across runs unless they
    collide. A candidate is regenerated if it matches a real value or an assigned surrogate of the
    same kind. If several values produce the same candidate, the smallest value gets it. Only
    unassigned values are retried.
    """
    pending_df = entities_df = checkpoint(
        entities_df.select("kind", "value").distinct()
    )
    reserved_df = entities_df.selectExpr("kind", "value AS surrogate")
    assigned_dfs = []
    for attempt in itertools.count():
        candidates_df = checkpoint(
            pending_df.withColumn("surrogate", _generate_surrogate(secret_key, attempt))
        )
        collisions_df = reserved_df.join(candidates_df, ["kind", "surrogate"], "semi")
        available_df = candidates_df.join(collisions_df, ["kind", "surrogate"], "anti")
        accepted_df = checkpoint(
            available_df.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned_dfs.append(accepted_df)
        if accepted_df.count() == candidates_df.count():
            discard(candidates_df, entities_df)
            return reduce(DataFrame.union, assigned_dfs).select(
                "kind", "value", "surrogate"
            )
        reserved_df = reserved_df.union(accepted_df.select("kind", "surrogate"))
        pending_df = candidates_df.select("kind", "value").join(
            accepted_df, ["kind", "value"], "anti"
        )


def build_given_name_mapping(
    groups: Iterable[Sequence[str]], secret_key: str
) -> dict[str, str]:
    """Map each given name to the next name in its group, in cyclic HMAC order.

    Names in a group share a gender and script. The mapping is one-to-one, and no name maps to
    itself.
    """
    mapping = {}
    for group in groups:
        names = sorted(
            set(group) - mapping.keys(),
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        if len(names) < 2:
            raise ValueError("each group of given names needs two names of its own")
        mapping |= zip(names, names[1:] + names[:1])
    return mapping


def _generate_surrogate(secret_key: str, attempt: int) -> Column:
    kind, value = col("kind"), col("value")
    inner_hash = sha2(
        concat_ws("\n", lit(secret_key), lit(str(attempt)), kind, value), 256
    )
    seed = sha2(concat(lit(secret_key), inner_hash), 256)

    def scramble(text: Column) -> Column:
        padding = repeat(substring(text, -1, 1), attempt // _ATTEMPTS_PER_LENGTH)
        is_hex = kind.isin("ipv6_address", "mac_address") | text.rlike(
            r"^(?=.*\d)\p{XDigit}+$"
        )
        return _scramble_text(concat(text, padding), seed, is_hex)

    email_prefix, tld = (
        regexp_extract(value, r"(.*)(\..*)", group) for group in (1, 2)
    )
    use_ip_format = (kind == "ip_address") & lit(attempt < _MAX_IP_ADDRESS_ATTEMPTS)
    card_account = substring(value, lit(2), length(value) - 2)
    card_payload = concat(substring(value, 1, 1), scramble(card_account))
    country = substring(value, 1, 2)
    bank_account = scramble(substr(value, lit(5)))
    iban = concat(
        country, _iban_check_digits(concat(bank_account, country)), bank_account
    )
    return (
        when(kind == "email", concat(scramble(email_prefix), tld))
        .when(
            use_ip_format,
            _generate_ip_address(value, seed, attempt < _ATTEMPTS_PER_LENGTH),
        )
        .when(kind == "card", concat(card_payload, _luhn_check_digit(card_payload)))
        .when(kind == "iban", iban)
        .when(
            kind == "street_address", _generate_street_address(value, scramble(value))
        )
        .otherwise(scramble(value))
    )


def _scramble_text(text: Column, seed: Column, is_hex: Column) -> Column:
    """Substitute each letter and digit within its alphabet. Unlisted letters fall back to Latin."""
    alphabets = when(is_hex, lit(list(_HEX_ALPHABETS))).otherwise(lit(list(_ALPHABETS)))

    def replace_character(character: Column, index: Column) -> Column:
        alphabet = coalesce(
            get(
                F.filter(alphabets, lambda candidate: contains(candidate, character)), 0
            ),
            when(character.rlike(r"\p{Lu}"), _LOWER_CASE_ALPHABETS[1].upper()),
            when(character.rlike(r"[\p{L}\p{N}]"), _LOWER_CASE_ALPHABETS[1]),
            character,
        )
        offset = pmod(xxhash64(seed, index), length(alphabet)).cast("int")
        return substring(alphabet, offset + 1, lit(1))

    return array_join(transform(split(text, ""), replace_character), "")


def _generate_ip_address(value: Column, seed: Column, keep_widths: bool) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        width = length(octet) if keep_widths else lit(0)
        low, high = (
            get(lit(limits), width) for limits in ([1, 1, 10, 100], [254, 9, 99, 254])
        )
        return (low + pmod(xxhash64(seed, index), high - low + 1)).cast("string")

    return array_join(transform(split(value, r"\."), replace_octet), ".")


def _generate_street_address(value: Column, scrambled: Column) -> Column:
    """Restore the original street type and replace a leading zero in the house number."""
    street_type_pattern = lit(
        f"(?<=^[^ ]{{1,6}}) {STREET_PREFIXES} | (?:{STREET_SUFFIXES})$"
    )
    position = regexp_instr(value, street_type_pattern)
    restored = overlay(scrambled, regexp_substr(value, street_type_pattern), position)
    return regexp_replace(restored, "^0", "1")


def _iban_check_digits(account_and_country: Column) -> Column:
    """Compute the two ISO 7064 MOD 97-10 check digits, mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(split(account_and_country, ""), lit(0), update_remainder)
    return lpad((98 - remainder * 100 % 97).cast("string"), 2, "0")


def _luhn_check_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, _DIGITS, "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return pmod(-total, lit(10)).cast("string")
