"""Classify HTML elements as content or boilerplate from their tags and attributes."""

import re
from enum import Enum, auto
from functools import lru_cache


def names(text: str) -> frozenset[str]:
    return frozenset(text.split())


class Hint(Enum):
    NONE = auto()
    # An article or main element, or an equivalent role.
    CONTENT = auto()
    # A header outside any article.
    HEADER = auto()
    # A form, or a boilerplate keyword mixed with other words. Full-page wrappers can also match this.
    MENTIONED = auto()
    # Class names or an id that indicate only boilerplate.
    NAMED = auto()
    # A tag or role dedicated to boilerplate.
    LANDMARK = auto()
    COMMENTS = auto()
    HIDDEN = auto()


# Tags, roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = names(
    "nav footer aside menu dialog button select datalist label svg canvas object audio video"
)
BOILERPLATE_ROLES = names(
    "navigation banner contentinfo complementary search dialog alert alertdialog menu menubar"
)
BOILERPLATE_WORDS = names(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination pager footer masthead sidebar widget related share sharing social cookie "
    "cookies consent notice popup modal newsletter subscribe signup login"
)
COMMENT_WORDS = names("comment comments commentlist replies reply respond disqus")
# Words that only describe an element's position or layout.
LAYOUT_WORDS = names(
    "area articles bar block body bottom box button buttons container content form global icons inner item left link "
    "links list main module outer page panel posts primary right secondary section site slot stories thread top unit "
    "wrap wrapper"
)
# Class names containing these words describe the page's state or topic rather than the element itself.
STATE_WORDS = names(
    "has with without no allowed closed disabled enabled category tag topic"
)
# Words that distinguish an article header from the site header.
ARTICLE_WORDS = names("article entry post section story")
# Words that only qualify a comment label, as in "user-comments".
QUALIFIER_WORDS = ARTICLE_WORDS | names("blog reader readers user users visitor")
# Body text elements. Their ids are link targets, and their classes usually describe their topic.
TEXT_TAGS = names("h1 h2 h3 h4 h5 h6 p a span blockquote pre figure th")

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_ALL_BOILERPLATE_WORDS = BOILERPLATE_WORDS | COMMENT_WORDS
_KNOWN_WORDS = (
    _ALL_BOILERPLATE_WORDS | LAYOUT_WORDS | STATE_WORDS | QUALIFIER_WORDS | {"header"}
)
_MAX_CACHED_LENGTH = 200


def classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, Hint]:
    """Return an element's signature (its tag, plus class and id words without digits) and its hint."""
    is_cacheable = len(attributes) <= _MAX_CACHED_LENGTH
    return (_describe if is_cacheable else _describe.__wrapped__)(
        tag, attributes, in_article
    )


@lru_cache(maxsize=4096)
def _describe(tag: str, attributes: str, in_article: bool) -> tuple[str, Hint]:
    raw_attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    class_words = [_words(name) for name in raw_attrs.get("class", "").split()]
    id_words = _words(raw_attrs.get("id", ""))
    signature = ".".join(
        [tag, *(word for words in class_words for word in words), *id_words]
    )

    labels = [words for words in class_words if words]
    if id_words and tag not in TEXT_TAGS:
        # Ids are often generated from heading text, so only use them when they are unambiguous.
        is_article_section = in_article and tag == "section"
        if _matches_only_keywords(
            id_words,
            (
                COMMENT_WORDS
                if is_article_section
                else _ALL_BOILERPLATE_WORDS | {"header"}
            ),
        ):
            labels = [id_words]
        elif tag == "div" and not in_article and not labels:
            labels = [id_words]
    if "-" in tag:
        labels.append(_words(tag))
    lowercase_attrs = {name: value.lower() for name, value in raw_attrs.items()}
    return signature, _infer_hint(
        tag, lowercase_attrs, labels, in_text=in_article or tag in TEXT_TAGS
    )


def _words(name: str) -> list[str]:
    """Tokenise a name into lower-case words.

    Camel case is split only if every part is a known word, because generated names are random mixed-case letters.
    """
    words = []
    for token in re.findall("[A-Za-z]+", name):
        parts = [part.lower() for part in re.findall(".[a-z]*", token)]
        words += parts if _KNOWN_WORDS.issuperset(parts) else [token.lower()]
    return words


def _infer_hint(
    tag: str, attrs: dict[str, str], labels: list[list[str]], in_text: bool
) -> Hint:
    style = attrs.get("style", "").replace(" ", "")
    role = attrs.get("role")
    # hidden="until-found" marks collapsed content, so it doesn't count as hidden.
    is_hidden = attrs.get("hidden") not in (None, "until-found")
    if (
        tag == "template"
        or is_hidden
        or "display:none" in style
        or "visibility:hidden" in style
    ):
        return Hint.HIDDEN
    unqualified_labels = (
        [word for word in label if word not in QUALIFIER_WORDS] for label in labels
    )
    if "comment" in (role, attrs.get("itemprop")) or any(
        _matches_only_keywords(label, COMMENT_WORDS) for label in unqualified_labels
    ):
        return Hint.COMMENTS
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return Hint.LANDMARK
    if labels and all(
        _matches_only_keywords(label, BOILERPLATE_WORDS) for label in labels
    ):
        return Hint.NAMED
    if (
        tag in ("article", "main")
        or role in ("main", "article")
        or attrs.get("itemprop") == "articlebody"
    ):
        return Hint.CONTENT

    element_labels = filter(STATE_WORDS.isdisjoint, labels)
    semantic_labels = [
        [word for word in label if word not in LAYOUT_WORDS] for label in element_labels
    ]
    # In body text, only a label's last word identifies the element: "share price" is a price, not a share button.
    words = {
        word for label in semantic_labels for word in (label[-1:] if in_text else label)
    }
    if tag == "form" or words & _ALL_BOILERPLATE_WORDS:
        return Hint.MENTIONED
    is_site_level = not in_text and all(map(ARTICLE_WORDS.isdisjoint, labels))
    return (
        Hint.HEADER
        if is_site_level and (tag == "header" or "header" in words)
        else Hint.NONE
    )


def _matches_only_keywords(label: list[str], keywords: frozenset[str]) -> bool:
    return not keywords.isdisjoint(label) and all(
        word in keywords or word in LAYOUT_WORDS for word in label
    )
