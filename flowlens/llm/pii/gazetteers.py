"""Gazetteers (word lists) used by the PII labelers."""

# Common first names and surnames.
FIRST_NAMES = frozenset("""
    Ahmed Alice Ali Amanda Ana Andrea Andrew Anna Anne Antonio Barbara Bob Brian Camille Carlos Carmen Charles
    Chloé Claire Daniel David Diego Elena Elizabeth Emily Emma Eva Fatima Felix François George Hannah Hans
    Helen Isabel Ivan Jack James Jane Javier Jean Jennifer Jessica John Jorge Joseph José Juan Julia Jürgen
    Karen Kevin Klaus Laura Linda Lisa Lucas Lucía Luis Lukas Manuel Maria Marie Mary María Matthew Michael
    Miguel Mohammed Monika Nancy Nicolas Olga Oliver Olivia Patricia Paul Pedro Peter Pierre Priya Richard
    Robert Sabine Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula Wei William Wolfgang Yuki
    """.split())
SURNAMES = frozenset("""
    Anderson Becker Bernard Brown Chen Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García
    González Harris Hernández Hoffmann Ivanov Jackson Johnson Jones Khan Kim Kumar Lee Lefebvre Li López Martin
    Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Petit Pérez Rodríguez Rossi Sato Schmidt Schneider
    Schulz Silva Singh Smith Sánchez Taylor Thompson Wagner Walker Wang Weber White Williams Wilson Zhang
    """.split())
TITLES = frozenset(
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

STREET_TYPES = frozenset(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
)
# Words indicating that a name refers to an organisation or a place.
INSTITUTIONS = frozenset(
    "Airport Award Center College Foundation GmbH Hospital Inc Ltd Museum University".split()
)
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud mail outlook proton protonmail yahoo".split()
)
# Card number prefixes of the major networks, and API key prefixes of some public services.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Keywords that typically precede each kind of PII, and keywords that precede non-PII values in the same format.
CONTEXT_KEYWORDS = {
    "email": {"contact", "correo", "courriel", "email", "mail", "write"},
    "ip": {"address", "client", "host", "ip", "ipv6", "login"},
    "card": {
        "amex",
        "card",
        "carte",
        "credit",
        "kreditkarte",
        "mastercard",
        "tarjeta",
        "visa",
    },
    "phone": {
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "telephone",
        "teléfono",
        "téléphone",
    },
    "national_id": {"passport", "security", "ssn", "taxpayer"},
    "account": {"account", "bank", "compte", "cuenta", "iban", "konto", "transfer"},
    "secret": {
        "apikey",
        "bearer",
        "credential",
        "key",
        "passwd",
        "password",
        "secret",
        "token",
    },
    "birth_date": {
        "birth",
        "birthday",
        "born",
        "dob",
        "geboren",
        "nacida",
        "nacido",
        "né",
        "née",
    },
    "address": {"address", "adresse", "dirección", "home", "live", "lives", "resides"},
    "name": {
        "contact",
        "customer",
        "dear",
        "name",
        "patient",
        "regards",
        "signed",
        *map(str.lower, TITLES),
    },
}
NON_PII_KEYWORDS = frozenset(
    "build checksum commit digest hash invoice isbn md5 order published released serial sha1 sha256 version".split()
)
