"""Detect boilerplate from an HTML element's class, id and role names."""

import re
from enum import IntEnum

# Keywords that indicate comment threads and other boilerplate.
_THREAD_WORDS = frozenset("comment comments disqus replies reply".split())
_BOILERPLATE_WORDS = _THREAD_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Generic layout and position keywords, which say nothing about an element's content.
_LAYOUT_WORDS = frozenset(
    """app area article articles bar block body bottom box btn button buttons col column container
    content form global icons inline inner item items js left link links list main mobile outer page
    panel post posts primary reader right secondary section site slot sticky text thread top unit
    user wrap wrapper""".split()
)
# Names such as "has-sidebar" or "tag-social" describe the content and do not indicate boilerplate.
_MODIFIER_PREFIX_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BoilerplateSignal(IntEnum):
    """How strongly a name indicates boilerplate.

    For example, ``related-posts`` is clearly boilerplate, while ``related-work`` may be a topic.
    """

    NONE, DOUBTFUL, FURNITURE, THREAD = range(4)


def classify_names(names: str) -> BoilerplateSignal:
    signals = [BoilerplateSignal.NONE]
    for name in names.split():
        words = set(tokenize_names(name)) - _LAYOUT_WORDS
        if words & _BOILERPLATE_WORDS and not _MODIFIER_PREFIX_PATTERN.search(name):
            strong_signal = (
                BoilerplateSignal.THREAD
                if words & _THREAD_WORDS
                else BoilerplateSignal.FURNITURE
            )
            signals.append(
                strong_signal
                if words <= _BOILERPLATE_WORDS
                else BoilerplateSignal.DOUBTFUL
            )
    return max(signals)


def tokenize_names(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(names)]


def has_header_name(names: str) -> bool:
    non_modifiers = (
        name for name in names.split() if not _MODIFIER_PREFIX_PATTERN.search(name)
    )
    return any("header" in tokenize_names(name) for name in non_modifiers)
