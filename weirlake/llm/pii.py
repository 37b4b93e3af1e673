"""Replace personal data (PII) with realistic surrogates, using only built-in Spark functions.

Masks such as ``[EMAIL]`` teach a model to generate masks, and lose coreference. Instead, each entity
gets one surrogate of the same type across the corpus: distinct entities stay distinct, and mentions
of the same entity share a surrogate while keeping their own formatting.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from re import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    upper,
    when,
    zip_with,
)

from weirlake.llm.cluster import checkpoint
from weirlake.llm.surrogates import (
    STREET_PREFIXES,
    STREET_SUFFIXES,
    assign_surrogates,
    build_given_name_mapping,
)
from weirlake.operators.joins import join_parent


@dataclass(frozen=True)
class EntityType:
    """Regexes for an entity type: a preserved prefix (``lead``) and the identifying ``body``.

    If ``grouped``, bodies with the same letters and digits are one entity, regardless of separators.
    """

    name: str
    body: str
    lead: str = ""
    grouped: bool = False


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_COUNTRY_CODE = r"\+(?:\d{1,3}(?!\d)|[17]|\d\d)[ .-]?"
_HEXTET = r"\p{XDigit}{1,4}+"
# A global, private or link-local first group; then seven more, or fewer around a double colon.
_IPV6_FIRST = r"(?<!\p{XDigit}{4}:)(?:[23]\p{XDigit}{3}|(?i:fd[\da-f]{2}|fe80))"
_IPV6_REST = (
    rf"(?:(?::{_HEXTET}){{7}}|(?!(?:::?{_HEXTET}){{7}})(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
    r"(?![:.]\p{XDigit})"
)
_MAC_ADDRESS = (
    r"(?<!\b\p{XDigit}{2}[:-])\p{XDigit}{2}(?:[:-]\p{XDigit}{2}){5}(?![:-]\p{XDigit})"
)

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    20: "AT|LU",
    21: "CH",
    22: "DE|GB|IE",
    24: "CZ|ES|RO|SE",
    25: "PT",
    27: "FR|GR|IT",
    28: "HU|PL",
}
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_STREET_NAME = r"\p{Lu}\p{Ll}{1,30}+(?:[ -]\p{Lu}\p{Ll}{1,30}+){0,2}"
_STREET = f"(?:{_STREET_NAME} (?:{STREET_SUFFIXES})|{STREET_PREFIXES} {_STREET_NAME})"

# If several types match at the same position, the first one listed takes precedence.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    ),
    EntityType("ip_address", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityType("ipv6_address", _IPV6_REST, _IPV6_FIRST),
    # Six digit pairs with dashes and no letters are more likely a timestamp.
    EntityType(
        "mac_address",
        rf"(?!(?:\d\d-){{2}}(?:\d\d[:-]){{3}}\d\d){_MAC_ADDRESS}",
        grouped=True,
    ),
    EntityType("iban", _IBAN, grouped=True),
    EntityType(
        "card",
        r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})",
        grouped=True,
    ),
    EntityType("national_id", r"\d{3}-\d\d-\d{4}", grouped=True),
    EntityType(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        f"(?:{_COUNTRY_CODE})?",
        True,
    ),
    EntityType("phone", r"(?:\(\d{1,4}\) ?)?\d(?:[ -]?\d){6,11}", _COUNTRY_CODE, True),
    EntityType("street_address", rf"(?<!\d[.,:-])[1-9]\d{{0,4}}+[A-Da-d]? {_STREET}"),
    EntityType("secret", r"[A-Z\d]{16}", "AKIA|ASIA"),
    EntityType("secret", r"[A-Za-z\d]{20,255}", "gh[pousr]_|sk-|sk_live_"),
    EntityType(
        "secret",
        r"""(?=[^\s"',;]{0,255}\d)[^\s"',;]{5,4095}[^\s"',;.]""",
        r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?""",
    ),
)

# Entity types whose mentions are compared case-insensitively.
_CASE_INSENSITIVE_TYPES = ("email", "ipv6_address", "mac_address")

# Common given names that aren't also ordinary words, by gender and script.
GIVEN_NAMES = {
    (
        "female",
        "Latin",
    ): """Alice Barbara Camille Carmen Claudia Elizabeth Emily Emma Isabel
        Jennifer Jessica Julia Laura Linda Lucia Maria Mary Monika Olivia Sarah Sophie Susan""",
    (
        "male",
        "Latin",
    ): """Antonio Carlos Daniel David Jacques James Javier John Joseph Juan Klaus
        Lukas Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William""",
    (
        "female",
        "Cyrillic",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "male",
        "Cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("female", "Greek"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "male",
        "Greek",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}

# Two cheap lookaheads that reject nearly every word before the full patterns are tried.
_NOT_PLAIN_WORD_LOOKAHEAD = r"(?!\p{LC}{1,19}+[,.]?\s(?![=:]))"
_CAPITALISED_PAIR_LOOKAHEAD = r"(?=\p{Lu}\S{1,40}+ \p{Lu})"

_TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? "
_SURNAME = r"(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}{1,30}-?){0,2}\p{Lu}\p{Ll}{1,30}"

# An entity can't start or end inside a word or a number.
_WORD_BOUNDARY_TEMPLATE = r"(?<![\p{LC}\d])(?:%s)(?![\p{LC}\d])"

_ENTITIES_SCHEMA = "array<struct<kind string, surrogate string>>"


def replace_personal_data(
    docs: DataFrame, key: str, given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES
) -> DataFrame:
    """Replace PII in ``text`` and add ``entities``: each mention's kind and surrogate, in order.

    Emails keep their format and top-level domain, phone numbers their country code and punctuation,
    and secrets their label and alphabet. Cards keep their network and IBANs their country, and both
    get valid check digits. IP and MAC addresses stay valid; an IPv6 address keeps its first group,
    and its compressed and expanded forms count as two entities. A person is detected by a known
    given name or a title before a surname, and is then replaced throughout that text, including
    single-name mentions. A given name maps to another of the same gender and script; a surname
    keeps its script. An English or French address keeps only its street type, such as Road or rue.

    Anyone with ``key`` can test guesses, so keep it secret. It appears in query plans unless
    redacted with ``spark.sql.redaction.string.regex``.

    Texts without entities, including null or empty ones, are returned unchanged and are never
    shuffled. Texts of any length are scanned in full. Duplicate rows are kept and get identical
    texts, ids are not read, and other columns pass through, except an existing ``entities`` column.
    """
    rewritten = _replace_entities(docs.drop("entities"), key, given_names)
    return rewritten.select("row.*", "entities")


def pseudonymize(
    docs: DataFrame, key: str, given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES
) -> DataFrame:
    """Replace PII like ``replace_personal_data``, but return exactly the input columns."""
    return _replace_entities(docs, key, given_names).select("row.*")


def _replace_entities(
    docs: DataFrame, key: str, given_names: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Return each input ``row`` as a struct with its rewritten text, along with its ``entities``."""
    name_mapping = build_given_name_mapping(
        [names.split() for names in given_names.values()], key
    )
    given_name_regex = f"(?:{'|'.join(map(escape, sorted(name_mapping)))})"
    person_regex = f"{_CAPITALISED_PAIR_LOOKAHEAD}(?:{_TITLE}|(?={given_name_regex} ))((?:{given_name_regex} ){{0,3}}{_SURNAME})"
    types_regex = "|".join(
        f"(?:{entity_type.lead})(?:{entity_type.body})" for entity_type in ENTITY_TYPES
    )
    static_regex = f"{_NOT_PLAIN_WORD_LOOKAHEAD}(?:{types_regex})"
    has_entity = coalesce(
        col("text").rlike(_WORD_BOUNDARY_TEMPLATE % f"{static_regex}|{person_regex}"),
        lit(False),
    )
    row = struct("*").alias("row")

    # Search each text for the static patterns and for the person names detected in that text.
    full_names = array_join(
        regexp_extract_all("text", lit(_WORD_BOUNDARY_TEMPLATE % person_regex), 1), " "
    )
    names = array_remove(array_distinct(split(full_names, " ")), "")
    matched_docs = checkpoint(
        docs.where(has_entity).select(
            row,
            names.alias("names"),
            unhex(sha2("text", 256)).alias("digest"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    pattern = format_string(
        _WORD_BOUNDARY_TEMPLATE,
        concat_ws("|", lit(static_regex), sort_array("names", False)),
    )

    matches = posexplode(regexp_extract_all("row.text", pattern, 0)).alias(
        "place", "mention"
    )
    mentions = checkpoint(
        _parse_mentions(
            matched_docs.select("digest", matches).distinct(), list(name_mapping)
        )
    )
    replacements = _build_replacements(mentions, key, name_mapping)
    joined = join_parent(
        matched_docs, replacements, "digest", "inner", spread_by="serial"
    )
    text = _interleave(split("row.text", pattern), col("entities.surrogate"))
    unmatched_docs = docs.where(~has_entity).select(
        row, array().cast(_ENTITIES_SCHEMA).alias("entities")
    )
    return unmatched_docs.union(
        joined.select(col("row").withField("text", text), "entities")
    )


def _parse_mentions(mentions: DataFrame, given_names: Sequence[str]) -> DataFrame:
    """Split each mention into ``kind``, ``lead`` and ``body``, and add its normalized ``value``."""
    mention = col("mention")

    def build_struct(
        kind: Column, prefix: Column, body: Column, grouped: bool
    ) -> Column:
        fields = {"kind": kind, "lead": prefix, "body": body, "grouped": lit(grouped)}
        return struct(*[field.alias(name) for name, field in fields.items()])

    def parse_as(entity_type: EntityType) -> Column:
        pattern = rf"\A({entity_type.lead})({entity_type.body})\z"
        prefix, body = (regexp_extract(mention, pattern, group) for group in (1, 2))
        return when(
            mention.rlike(pattern),
            build_struct(lit(entity_type.name), prefix, body, entity_type.grouped),
        )

    name_kind = when(mention.isin(*given_names), "given_name").otherwise("surname")
    parsed = coalesce(
        *map(parse_as, ENTITY_TYPES), build_struct(name_kind, lit(""), mention, False)
    )
    body = col("body")
    stripped = when(col("grouped"), regexp_replace(body, r"\P{Alnum}", "")).otherwise(
        body
    )
    value = when(col("kind").isin(*_CASE_INSENSITIVE_TYPES), lower(stripped)).otherwise(
        stripped
    )
    return mentions.select("digest", "place", inline(array(parsed))).withColumn(
        "value", value
    )


def _build_replacements(
    mentions: DataFrame, key: str, name_mapping: Mapping[str, str]
) -> DataFrame:
    """Return the ordered ``entities`` per text ``digest``, each formatted to match its mention."""
    surrogates = assign_surrogates(mentions.where("kind <> 'given_name'"), key)
    body = col("body")
    surrogate = col("surrogate")
    mapped_name = map_from_arrays(
        lit(list(name_mapping)), lit(list(name_mapping.values()))
    )[body]
    with_separators = _interleave(split(body, r"\p{Alnum}"), split(surrogate, ""))
    punctuated = when(col("grouped"), with_separators).otherwise(surrogate)
    formatted = (
        when(col("kind") == "given_name", mapped_name)
        .when(
            col("kind").isin(*_CASE_INSENSITIVE_TYPES) & (body == upper(body)),
            upper(punctuated),
        )
        .otherwise(punctuated)
    )
    entity = struct("kind", concat("lead", formatted).alias("surrogate")).alias(
        "entity"
    )
    return (
        join_parent(mentions, surrogates, ["kind", "value"], spread_by="digest")
        .groupBy("digest")
        .agg(
            sort_array(collect_list(struct("place", entity)))["entity"].alias(
                "entities"
            )
        )
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )
