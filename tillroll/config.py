"""Report settings: the promotions the report excludes and the display labels.

The values below are the business constants of the promotion report. They must
match the names and codes used in the chain's promotion dictionary and loyalty
export exactly, so they are written here as plain text.
"""

from __future__ import annotations

from dataclasses import dataclass


# Promotion names and codes the report treats specially.
# Cash rounding of the receipt to 50 kopecks: removed before every metric.
ROUNDING_PROMO_NAME = "Округление суммы чека до 0,50 руб наличный расчёт"
ROUNDING_PROMO_CODE = "SR10_59320322"
# The shopper-ticket discount: removed from the promotion rankings only.
TICKET_PROMO_NAME = "Скидка по Билету Докупателя"
TICKET_PROMO_CODE = "SR10_1485"

# Display labels of the detail sheet for missing item, promotion and mechanic.
LABEL_NO_ITEM_NAME = "Товар без акции"
LABEL_NO_PROMO = "Без акции"
LABEL_NO_MECHANIC = "Механика не указана"

# Per-shop sheet names: this prefix plus the shop number, at most 31 characters.
SHOP_LABEL_PREFIX = "Магазин_"
SHOP_LABEL_MAX_CHARS = 31


@dataclass(frozen=True)
class ReportConfig:
    """Which promotion column keys the report and which promotions it excludes.

    ``promo_key`` is ``promo_name`` for the named report and ``promo_code`` for the
    by-code report. The two exclusions compare against that column exactly, and a
    null value never counts as excluded.
    """

    promo_key: str = "promo_name"
    rounding: str = ROUNDING_PROMO_NAME
    ticket: str = TICKET_PROMO_NAME
    top_share: int = 15
    top_receipts: int = 10
    top_discount: int = 10
    top_items: int = 10


BY_NAME = ReportConfig()
BY_CODE = ReportConfig(promo_key="promo_code", rounding=ROUNDING_PROMO_CODE, ticket=TICKET_PROMO_CODE)
