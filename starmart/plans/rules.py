"""Business rule sets of the chain, in evaluation order.

The first matching substring wins, so order is part of the rule: ``MED`` comes
before ``RA`` (medicated food is medication) and ``WHATS`` before ``APP``.
"""

from __future__ import annotations

UNKNOWN = "Nao Informado"
UNKNOWN_CODE = "N/I"
UNKNOWN_KEY = "NAO INFORMADO"

# Category tokens (matched on the upper-case, unaccented spelling) and their labels, in order.
CATEGORY_RULES = (
    ("MED", "Medicamento"),
    ("PETISC", "Petisco"),
    ("RA", "Racao"),
    ("HIG", "Higiene"),
    ("BRINQ", "Brinquedo"),
    ("ACESS", "Acessorio"),
    ("SERV", "Servico"),
)

# Category groups by canonical category.
CATEGORY_GROUPS = (
    ("Medicamento", "Saude e Higiene"),
    ("Higiene", "Saude e Higiene"),
    ("Petisco", "Alimentacao"),
    ("Racao", "Alimentacao"),
    ("Brinquedo", "Bem-estar"),
    ("Acessorio", "Bem-estar"),
    ("Servico", "Bem-estar"),
)

# Sales channel tokens and their labels, in order.
CHANNEL_RULES = (
    ("WHATS", "WhatsApp"),
    ("APP", "App"),
    ("SITE", "Site"),
    ("LOJA", "Loja Fisica"),
    ("TEL", "Telefone"),
)

# Whole-token spellings of the discount flag (after trimming and upper-casing without accents).
DISCOUNT_YES = ("S", "SIM", "1", "X", "TRUE", "V")
DISCOUNT_NO = ("N", "NAO", "0", "FALSE", "F")
DISCOUNT_LABELS = ("Sim", "Nao", UNKNOWN)

# Store size by sales area in square metres: upper limits, inclusive.
SIZE_BANDS = ((149, "Pequena"), (400, "Media"), (None, "Grande"))

# State suffix removed from typed store names.
STORE_NAME_SUFFIX = "/SC"

# Calendar labels (unaccented), Monday first, and months January first.
WEEKDAYS = ("Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado", "Domingo")
WEEKEND = ("Sabado", "Domingo")
MONTHS = (
    "Janeiro", "Fevereiro", "Marco", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# Default calendar range: first order day to the end of the extraction window.
CALENDAR_START = "2023-09-01"
CALENDAR_END = "2024-09-30"

# Expected order window checked by the date-range audit.
ORDER_WINDOW = ("2023-09-01", "2024-08-31")
