"""Business constants of the warehouse, kept as overridable defaults.

These are the values the service's reports are defined with; jobs take them as
parameters so a deployment can change a price list or the calendar range
without touching job code.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

#: Subscription plans and monthly prices: name -> price.
PLANS: dict[str, Decimal] = {
    "Premium": Decimal("14.99"),
    "Con Publicidad": Decimal("4.99"),
    "Gratis": Decimal("0.00"),
}

#: Calendar covered by the date dimension; facts keep only dates inside it.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

#: Campaign attributes given to every advertiser-derived campaign.
CAMPAIGN_PREFIX = "Campaña "
CAMPAIGN_START = dt.date(2024, 1, 1)
CAMPAIGN_END = dt.date(2024, 12, 31)
CAMPAIGN_BUDGET = Decimal("50000.00")

#: Title given to an ad derived from impressions: prefix + source ad id.
AD_TITLE_PREFIX = "Anuncio "

#: Device categories: first rule whose substrings occur in the lower-cased label wins.
DEVICE_RULES: list[tuple[tuple[str, ...], str]] = [
    (("mobile", "phone"), "Mobile"),
    (("tablet", "ipad"), "Tablet"),
    (("tv", "smart"), "TV"),
    (("web", "browser"), "Desktop"),
]
DEVICE_OTHER = "Other"

#: Day periods by hour of day (inclusive ranges) and the business-hours span.
DAY_PERIODS: list[tuple[int, int, str]] = [
    (0, 5, "Madrugada"),
    (6, 11, "Mañana"),
    (12, 17, "Tarde"),
    (18, 23, "Noche"),
]
BUSINESS_HOURS = (8, 17)

#: Labels of the weekend comparison report.
WEEKEND_LABEL = "Fin de Semana"
WEEKDAY_LABEL = "Días Laborables"

#: A session counts as completed at or above this watched percentage.
COMPLETED_PCT = 90

#: Role labels: of a credited person overall, and of a credit on one item.
ROLE_DIRECTOR, ROLE_ARTIST = "director", "artista"
CREDIT_DIRECTOR, CREDIT_ARTIST = "Director", "Artista"
#: Catalog type (exact, untrimmed) whose credits are directors.
VIDEO_TYPE = "video"

#: Default surrogate-id start values per Silver table.
ID_STARTS = {"users": 1001, "content": 3001, "streaming_sessions": 9001, "ad_impressions": 14001}

#: Actor recorded in change history by the loading jobs.
ETL_ACTOR = "etl"
