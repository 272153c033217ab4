"""Classify request URLs by action and extract their arguments.

Matching is case-sensitive and nothing is decoded or trimmed. IDs stay strings, so `007` is not `7`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, substring_index, when

from shoptrail.functions import ColumnOrName, as_column

# The logged URL for each action kind, as the (prefix, suffix) around its argument.
URL_FORMS = {
    "search": ("/search?keyword=", ""),
    "item": ("/item/", ".html"),
    "store": ("/store/", ""),
    "pay": ("/pay/", ""),
}

# Prefixes used to classify logged URLs. Searches and payments match on the first four characters
# only, so `/season` is a search and `/payment/8` a payment.
KIND_PREFIXES = {"search": "/sea", "item": "/item/", "store": "/store/", "pay": "/pay"}


def is_search(url: ColumnOrName = "action_url") -> Column:
    """Check whether the URL is a search."""
    return as_column(url).startswith(KIND_PREFIXES["search"])


def is_payment(url: ColumnOrName = "action_url") -> Column:
    """Check whether the URL is a payment. Each payment buys one unit."""
    return as_column(url).startswith(KIND_PREFIXES["pay"])


def is_goods_view(url: ColumnOrName = "action_url") -> Column:
    """Check whether the URL is exactly `/item/<digits>.html`."""
    url = as_column(url)
    return url.startswith(KIND_PREFIXES["item"]) & url.rlike(r"^/item/[0-9]+\.html\z")


def is_store_visit(url: ColumnOrName = "action_url") -> Column:
    """Check whether the URL is exactly `/store/<digits>`."""
    url = as_column(url)
    return url.startswith(KIND_PREFIXES["store"]) & url.rlike(r"^/store/[0-9]+\z")


def is_catalog_page(url: ColumnOrName = "action_url") -> Column:
    """Check whether the URL is a goods page or a store page."""
    return is_goods_view(url) | is_store_visit(url)


def searched_keyword(url: ColumnOrName = "action_url") -> Column:
    """Extract the keyword after the last `=` (the whole URL if absent); null for non-searches."""
    return when(is_search(url), substring_index(url, "=", -1))


def paid_goods_id(url: ColumnOrName = "action_url") -> Column:
    """Extract the goods ID after the last `/` of a payment URL; null for other actions."""
    return when(is_payment(url), substring_index(url, "/", -1))


def viewed_goods_id(url: ColumnOrName = "action_url") -> Column:
    """Extract the goods ID from a goods page URL; null for other actions."""
    return when(
        is_goods_view(url), substring_index(substring_index(url, "/", -1), ".", 1)
    )


def extract_store_id(url: ColumnOrName = "action_url") -> Column:
    """Extract the store ID from a store page URL; null for other actions."""
    return when(is_store_visit(url), substring_index(url, "/", -1))


def action_kind(url: ColumnOrName = "action_url") -> Column:
    """Classify a URL as `search`, `item`, `store`, `pay` or `other` by its prefix alone."""
    cases = [
        when(as_column(url).startswith(prefix), kind)
        for kind, prefix in KIND_PREFIXES.items()
    ]
    return coalesce(*cases, lit("other"))


def url_for_action(kind: ColumnOrName, argument: ColumnOrName) -> Column:
    """Build the URL logged for an action; null for an unknown kind or a null argument."""
    cases = [
        when(as_column(kind) == name, concat(lit(prefix), argument, lit(suffix)))
        for name, (prefix, suffix) in URL_FORMS.items()
    ]
    return coalesce(*cases)
