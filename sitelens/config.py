"""Site-specific rules and thresholds, kept as data so another site can swap them.

Every classifier in :mod:`sitelens.functions.classify` reads its ordered rules
from here. Order matters: the first matching rule wins.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Referrer platform rules, in order: (substring, ignore_case, label).
# A referrer that matches none of them, or is NULL or empty, is "other".
REFERRER_RULES: tuple[tuple[str, bool, str], ...] = (
    ("google.com", False, "google_search"),
    ("gclid=", True, "paid_google_search"),
    ("instagram.com", False, "instagram"),
    ("featured-links", True, "instagram"),
    ("quick-links", True, "instagram"),
    ("facebook.com", False, "facebook"),
    ("fbclid=", True, "facebook"),
    ("pinterest.com", False, "pinterest"),
    ("linkedin.com", False, "linkedin"),
    ("yelp.com", False, "yelp"),
    ("stan.store", False, "product_sales"),
    ("semrush.com", False, "site_development"),
    ("showit", False, "site_development"),
    ("pic-time", False, "site_development"),
)
OWN_SITE_LABEL = "own_site"
DEFAULT_SITE_DOMAIN = "shutterfield.example"

# Page type rules, in order. Paths compare whole and case-sensitively; a
# trailing slash counts. The second rule tests the lower-cased title instead.
HOME_PATH = "/"
BLOG_TITLE_WORD = "blog"
PAGE_PATH_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("/home",), "home_page"),
    (("/about", "/all-about-me/"), "about_page"),
    (("/contact",), "contact_page"),
    (("/family-photography", "/family-and-children-portraits/"), "family_page"),
    (("/headshot-and-branding-photography",), "branding_page"),
    (("/maternity-and-newborn-photography", "/maternity/"), "maternity_page"),
    (("/mini-sessions",), "minis_page"),
    (
        ("/senior-pictures", "/seinor-pictures", "/senior-rep-team", "/senior-testimonials"),
        "seniors_page",
    ),
    (("/for-photographers",), "photograhers_page"),
    (("/frequently-asked-questions/",), "faq_page"),
)

# Every label the page type rules can emit, as the fact table accepts them.
PAGE_TYPES: tuple[str, ...] = (
    "blog", "home_page", "about_page", "contact_page", "family_page", "branding_page",
    "maternity_page", "minis_page", "seniors_page", "photograhers_page", "faq_page", "other",
)

# Event names by interaction kind (compared lower-cased).
PASSIVE_EVENTS = ("page_view", "scroll", "view_item")
ACTIVE_EVENTS = ("click", "form_submit", "sign_up")
CONVERSION_MARK = "conversion"
EVENT_TYPES = ("passive", "active", "conversion", "other")

# Session medium to channel (compared lower-cased).
ORGANIC_MEDIUMS = ("organic",)
PAID_MEDIUMS = ("cpc", "ppc", "paid")
NAMED_MEDIUMS = ("email", "referral", "social")

# Hour ranges (inclusive) of the time-of-day buckets.
TIME_BUCKETS: tuple[tuple[int, int, str], ...] = (
    (0, 5, "early_morning"),
    (6, 11, "morning"),
    (12, 17, "afternoon"),
    (18, 21, "evening"),
    (22, 23, "late_night"),
)

RECENCY_SEGMENTS = ("new", "returning_week", "returning_month", "repeat_long_term")
PLATFORM_MARKS = ("web", "amp", "app")

DASHBOARD_ALL_TYPES = "All Page Types"
DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-03-31"
CAMPAIGN_DATE = "2025-02-01"
HITS_START = "2024-10-01"
HITS_END = "2025-03-31"


@dataclass(frozen=True)
class SiteConfig:
    """Per-site parameters of the staging and fact models."""

    site_domain: str = DEFAULT_SITE_DOMAIN
    spam_source: str = "leadsgo.example"
    spam_min_seconds: float = 3600.0
    pageview_cap: int | None = 100
    bounce_full: float = 100.0
    referrer_rules: tuple[tuple[str, bool, str], ...] = field(default=REFERRER_RULES)


DEFAULT_SITE = SiteConfig()
