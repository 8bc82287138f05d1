"""URL expressions: anchor extraction, resolution against a site root, splitting
and the crawl policies of the two site layouts.

URLs are split with one regular expression instead of ``parse_url`` so that
text with spaces or odd characters still splits; a URL that does not split at
all is treated as blocked, never as allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.functions.text import strip_ws

SITE_ROOTS = {
    "listly": "https://www.listly.example.com",
    "motorbay": "https://www.motorbay.example.com",
}
LISTLY_HOST = "listly.example.com"

# listly: substrings of path + "?" + query that block a URL.
LISTLY_BLOCKED_SUBSTRINGS = [
    "--", "/ads-locations", "/ads-categories", "/ads-filters", "/ads-type", "/saved-search/",
    "/134461134/", "/password-reset", "/password-update", "/confirm", "/promote",
    "/payment/transaction", "/select-payment",
]
# listly: substrings of the query that block a URL.
LISTLY_BLOCKED_QUERY_TOKENS = [
    "utm_source", "c=", "account=", "filters=", "sort=", "type=", "query=", "email=",
    "tree.brand=", "someParam=", "phones=", "gclid=", "scope=", "locale=", "similar=",
    "categoryName=", "categoryType=", "short=", "actions=", "deprecation_warning=",
    "switch_locale=", "shop_required=", "nearby=", "login-modal",
]
# listly: ad paths with an action segment.
LISTLY_BLOCKED_PATH_PATTERN = r"/ad/[^/]+/(delete|edit|report)"
# motorbay: path prefixes that block a URL.
MOTORBAY_BLOCKED_PREFIXES = [
    "/vehicle_more.php", "/login.php", "/add-favorite.php", "/get-phone.php",
    "/get-price-range.php", "/sug.php",
]

LISTLY_AD_PATH = r"^/en/ad/[A-Za-z0-9_/-]+$"
MOTORBAY_AD_URL = r"^https://www\.motorbay\.example\.com/buy/[A-Za-z0-9-]+-[0-9]+$"

_SPLIT = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"

# Regions whose markup is not part of the page's links or text.
HIDDEN_ELEMENTS = r"(?is)<(script|style|svg|noscript)\b.*?</\1\s*>"
COMMENTS = r"(?s)<!--.*?-->"
_ANCHOR_HREF = r"""(?is)<a\s[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)"""


def strip_hidden(html: Column) -> Column:
    """Remove script, style, svg and noscript elements, then comments."""
    return F.regexp_replace(F.regexp_replace(html, HIDDEN_ELEMENTS, ""), COMMENTS, "")


def decode_basic_entities(col: Column) -> Column:
    out = col
    for entity, char in [("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&lt;", "<"),
                         ("&gt;", ">"), ("&#38;", "&"), ("&amp;", "&")]:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def anchor_hrefs(html: Column) -> Column:
    """Array of href values of the anchors in ``html`` (quotes removed, entities decoded)."""
    raw = F.regexp_extract_all(strip_hidden(html), F.lit(_ANCHOR_HREF), 1)
    return F.transform(raw, lambda h: decode_basic_entities(
        F.regexp_replace(h, r"""^["']|["']$""", "")))


def site_root(site: Column, roots: dict = SITE_ROOTS) -> Column:
    out = F.lit(None).cast("string")
    for name, root in roots.items():
        out = F.when(site == name, F.lit(root)).otherwise(out)
    return out


def resolve_href(href: Column, root: Column) -> Column:
    """Resolve an href against a site root (absolute URLs and other schemes stay)."""
    h = strip_ws(href)
    return (F.when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), h)
            .when(h.startswith("//"), F.concat(F.lit("https:"), h))
            .when(h.startswith("/") | h.startswith("?") | h.startswith("#") | (h == ""),
                  F.concat(root, h))
            .otherwise(F.concat(root, F.lit("/"), h)))


def cut_query_fragment(url: Column) -> Column:
    return F.regexp_replace(url, r"[?#].*$", "")


def url_parts(url: Column) -> Column:
    """struct(ok, host, path, query) of a URL; ``ok`` is false when it does not split."""
    ok = url.rlike(_SPLIT) & ~F.regexp_extract(url, _SPLIT, 2).rlike(r"[\[\]]")
    query = F.regexp_extract(url, _SPLIT, 4)
    return F.struct(
        ok.alias("ok"),
        F.lower(F.regexp_extract(url, _SPLIT, 2)).alias("host"),
        F.regexp_extract(url, _SPLIT, 3).alias("path"),
        F.regexp_replace(query, r"^\?", "").alias("query"),
    )


def is_blocked(url: Column, site: Column) -> Column:
    """Crawl-policy decision for a URL of a site; an unsplittable URL is blocked."""
    parts = url_parts(url)
    path, query = parts["path"], parts["query"]
    path_query = F.concat(path, F.lit("?"), query)
    listly = (F.exists(F.array(*[F.lit(s) for s in LISTLY_BLOCKED_SUBSTRINGS]),
                       lambda s: F.contains(path_query, s))
              | F.exists(F.array(*[F.lit(s) for s in LISTLY_BLOCKED_QUERY_TOKENS]),
                         lambda s: F.contains(query, s))
              | path.rlike(LISTLY_BLOCKED_PATH_PATTERN))
    motorbay = F.exists(F.array(*[F.lit(p) for p in MOTORBAY_BLOCKED_PREFIXES]),
                        lambda p: F.startswith(path, p))
    by_site = (F.when(site == "listly", listly).when(site == "motorbay", motorbay)
               .otherwise(F.lit(False)))
    return F.when(url.isNull() | ~parts["ok"], F.lit(True)).otherwise(by_site)


def is_listly_host(host: Column) -> Column:
    return (host == LISTLY_HOST) | host.endswith("." + LISTLY_HOST)


def is_ad_url(url: Column, site: Column) -> Column:
    """Ad-detail URL of its site and allowed by the site's policy."""
    parts = url_parts(url)
    listly = (parts["ok"] & is_listly_host(parts["host"]) & parts["path"].rlike(LISTLY_AD_PATH)
              & ~is_blocked(url, F.lit("listly")))
    motorbay = url.rlike(MOTORBAY_AD_URL)
    return F.coalesce(F.when(site == "listly", listly).when(site == "motorbay", motorbay),
                      F.lit(False))
