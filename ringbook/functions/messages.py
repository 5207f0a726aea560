"""Expressions that select the recording for a call and render the XML reply to the provider."""

from itertools import product
from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    left,
    length,
    lit,
    replace,
    when,
)

from ringbook import programme

AUDIO_KEYS = tuple(
    "_".join(parts)
    for parts in product(
        programme.PHONE_OWNERS,
        programme.LANGUAGES,
        programme.SITES,
        programme.CALL_TYPES,
    )
)


def _known_or_default(
    value: Column, known_values: tuple[str, ...], default: Column | str
) -> Column:
    return when(value.isin(*known_values), value).otherwise(default)


def owner_part(phone_type: Column) -> Column:
    """Return the owner part of the audio key: whether the message addresses the carer or someone who relays it."""
    return _known_or_default(
        phone_type, programme.PHONE_OWNERS, programme.DEFAULT_OWNER
    )


def language_part(language: Column) -> Column:
    """Return the language part of the audio key."""
    return _known_or_default(language, programme.LANGUAGES, programme.DEFAULT_LANGUAGE)


def site_part(site: Column, language: Column) -> Column:
    """Return the site part of the audio key. A site without recordings falls back to the language's default site."""
    defaults = create_map(
        *(lit(x) for pair in programme.DEFAULT_SITE_BY_LANGUAGE.items() for x in pair)
    )
    return _known_or_default(site, programme.SITES, defaults[language_part(language)])


def type_part(call_type: Column) -> Column:
    """Return the call type part of the audio key."""
    return _known_or_default(call_type, programme.CALL_TYPES, programme.LATER_WEEKS)


def audio_key_parts() -> dict[str, Column]:
    """Return the four parts of a ledger row's audio key, keyed by source column."""
    return {
        "phone_type": owner_part(col("phone_type")),
        "language": language_part(col("language")),
        "site": site_part(col("site"), col("language")),
        "call_type": type_part(col("call_type")),
    }


def audio_key() -> Column:
    """Return the key of the recording for a ledger row; always one of ``AUDIO_KEYS``."""
    return concat_ws("_", *audio_key_parts().values())


def audio_key_from_filename(file_name: Column) -> Column:
    """Extract the audio key from a file name, or return null if it lacks the audio suffix."""
    stem = left(file_name, length(file_name) - len(programme.AUDIO_SUFFIX))
    return when(file_name.endswith(programme.AUDIO_SUFFIX), stem)


def render_reply(route: Column, played_key: Column, base_url: str) -> Column:
    """Render the XML reply for a routed event. End events need no reply and return null."""
    url = concat(
        lit(escape(base_url, {'"': "&quot;"})), played_key, lit(programme.AUDIO_SUFFIX)
    )
    play_xml = replace(lit(programme.PLAY_RESPONSE_XML), lit("%s"), url)
    return when(route.startswith("play"), play_xml).when(
        route.startswith("reject"), programme.REJECT_RESPONSE_XML
    )
