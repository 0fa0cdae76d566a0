"""Normalize the provider's free-text weather phrases to a small set of labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword-to-label mapping, in order of precedence.
KEYWORD_LABELS = {
    "STORM": "Stormy",
    "SNOW": "Snowy",
    "RAIN": "Rainy",
    "UNKNOWN": "Rainy",
    "WINDY": "Windy",
    "CLOUDY": "Cloudy",
}
FAIR = "Fair"

# The icon shown after each label on the summary cards.
ICONS = {
    "Stormy": "⛈",
    "Snowy": "❄️",
    "Rainy": "🌧",
    "Windy": "💨",
    "Cloudy": "☁️",
    "Fair": "☀️",
}


def _first_match(phrase: Column, labels: dict[str, str], null_label: str) -> Column:
    upper_phrase = F.upper(phrase)
    matches = [
        F.when(upper_phrase.contains(keyword), label)
        for keyword, label in labels.items()
    ]
    return F.coalesce(*matches, phrase, F.lit(null_label))


def condition_label(phrase: Column) -> Column:
    """Label a phrase by its highest-precedence keyword. Null is Fair; unmatched text is unchanged."""
    return _first_match(phrase, KEYWORD_LABELS, FAIR)


def condition_with_icon(phrase: Column) -> Column:
    """Like `condition_label`, but append an icon and also match the keyword FAIR."""
    labels = {**KEYWORD_LABELS, "FAIR": FAIR}
    labels_with_icons = {
        keyword: f"{label} {ICONS[label]}" for keyword, label in labels.items()
    }
    return _first_match(phrase, labels_with_icons, labels_with_icons["FAIR"])
