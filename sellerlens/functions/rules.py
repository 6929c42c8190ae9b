"""Business rule tables, shipped as presets. Operators take them as arguments."""

from __future__ import annotations

# Marketplace account ids and the organisation labels reports use for them.
ORG_LABELS: dict[int, str] = {
    12: "Организация 1",
    13: "Организация 2",
    14: "Организация 3",
    16: "Организация 4",
    49: "Организация 5",
}

# Tax rate per organisation label before the 5% surcharge; any other label pays DEFAULT_TAX_RATE.
WB_TAX_RATES: dict[str, float] = {"Организация 1": 0.07, "Организация 5": 0.11, "Организация 3": 0.04}
OZ_TAX_RATES: dict[str, float] = {"Организация 4": 0.07, "Организация 5": 0.11, "Организация 3": 0.04}
DEFAULT_TAX_RATE = 0.02
TAX_SURCHARGE = 0.05

# Fixed packaging cost per unit in roubles, on top of which the marking fee is paid.
PACKAGING_COST = 150.0

# Manager label for a card without tags.
NO_MANAGER = "нет менеджера"

# Warehouse left out of the WB stock report.
EXCLUDED_WAREHOUSE = "Санкт-Петербург Шушары"

# Share of outbound (to-client) units counted as stock in the daily stock table.
TRANSIT_WEIGHT = 0.7

# Subcategory keyword rules on the lower-cased card title, first match wins. Each rule is
# (label, substrings that must all be in the title, alternatives of which one must be in
# the title, substrings that must not be in the title, substring the subject must hold).
KEYWORD_RULES: list[tuple[str, tuple[str, ...], tuple[str, ...], tuple[str, ...], str | None]] = [
    ("Куртки кожаные", ("куртка", "кожан"), (), (), "куртк"),
    ("Куртки зимние", ("куртка", "зимн"), (), ("стеган",), None),
    ("Куртки демисезон", ("куртка", "демисез"), (), (), None),
    ("Куртки стеганные", ("куртка", "стеган"), (), (), None),
    ("Пальто-пиджак", ("пальто", "пиджак"), (), (), None),
    ("Дубленки авиатор", ("дублен", "авиатор"), (), (), None),
    ("Дубленки двухсторонние", ("дублен",), ("двух", "двуст"), (), None),
]

# OZ ledger accrual types (T) and service groups (G) that the measures test.
T_REVENUE = "Выручка"
T_REVENUE_RETURN = "Возврат выручки"
T_DISCOUNT_POINTS = "Баллы за скидки"
T_PARTNER_PROGRAMS = "Программы партнёров"
T_LOGISTICS = "Логистика"
T_RETURN_LOGISTICS = "Обратная логистика"
T_ACQUIRING = "Эквайринг"
T_CROSSDOCK = "Кросс-докинг"
T_COURIER_PICKUP = "Вывоз товара со склада силами Ozon: Доставка курьером"
T_RETURNS_TO_SELLER = "Доставка возвратов до склада продавца силами Ozon"
T_LAST_MILE = "Последняя миля"
T_LAST_MILE_CANCEL = "Последняя миля - отмена начисления"
T_REVIEW_POINTS = "Баллы за отзывы"
T_REVIEW_PURCHASE = "Приобретение отзывов на платформе"
T_STENCILS = "Трафареты"
T_SEARCH_PROMOTION = "Продвижение в поиске"
T_TOP_PLACEMENT = "Вывод в топ"

G_SALES = "Продажи"
G_RETURNS = "Возвраты"
G_OZ_FEE = "Вознаграждение Ozon"
G_DELIVERY = "Услуги доставки"
G_AGENTS = "Услуги агентов"
G_OTHER = "Другие услуги"
G_COMPENSATIONS = "Компенсации и декомпенсации"
G_OTHER_ACCRUALS = "Прочие начисления"
G_FBO = "Услуги FBO"
G_PROMOTION = "Продвижение и реклама"

# Sheets of the marketing export and which channel they feed.
SHEET_OZ_ADS = "oz_ads"
WB_EXTERNAL_SHEETS = ("external_ads", "bloggers", "giveaways")

# Loan statuses that mean the loan was issued.
ISSUED_STATUSES = ("LoanIssued", "LoanReturned")
