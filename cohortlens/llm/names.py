"""Personal name lists by script and gender, for name detection and synthetic name generation."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

FEMALE = "female_name"
MALE = "male_name"
SURNAME = "surname"

# Maps each honorific to the kind of given name it implies, or None if it is gender-neutral.
TITLES = {
    **dict.fromkeys("Mr Herr Monsieur Señor Sr Господин Κύριος".split(), MALE),
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(), FEMALE
    ),
    **dict.fromkeys("Dr Prof".split()),
}


class ScriptNames(NamedTuple):
    """A script's common names, plus letters and suffixes for generating synthetic ones.

    Name and suffix lists are space-separated strings keyed by gender.
    """

    given: dict[str, str]
    given_endings: dict[str, str]
    surnames: dict[str, str]
    surname_endings: dict[str, str]
    consonants: str
    vowels: str


_LATIN_SURNAMES = (
    "Adler Baker Bernard Castro Dubois Ellis Fischer Fournier Hartmann Hayes Keller Lambert Molina "
    "Moreau Navarro Ortega Palmer Reed Romero Sutton Vogel Walsh Weber Young"
)

SCRIPTS = {
    "LATIN": ScriptNames(
        given={
            FEMALE: "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma "
            "Hannah Isabel Jane Jennifer Julia Karen Laura Linda Lisa Lucía Maria Marie Mary María "
            "Monika Nathalie Olivia Patricia Petra Sabine Sarah Sophie Susan Ursula",
            MALE: "Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Jacques "
            "James Javier John Joseph José Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel "
            "Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang",
        },
        given_endings={FEMALE: "lia na nda ra ssa tta", MALE: "ldo n nd rt rus s"},
        surnames={FEMALE: _LATIN_SURNAMES, MALE: _LATIN_SURNAMES},
        surname_endings=dict.fromkeys((FEMALE, MALE), "berg ford ley mont nez son ton"),
        consonants="bdfgklmnprstv",
        vowels="aeiou",
    ),
    "CYRILLIC": ScriptNames(
        given={
            FEMALE: "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            MALE: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        given_endings={FEMALE: "лина мила рия на", MALE: "мир слав дим н"},
        surnames={
            FEMALE: "Волкова Зайцева Козлова Лебедева Морозова Новикова Орлова Соколова",
            MALE: "Волков Зайцев Козлов Лебедев Морозов Новиков Орлов Соколов",
        },
        surname_endings={FEMALE: "кова лина рева", MALE: "ков лин рев"},
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
    ),
    "GREEK": ScriptNames(
        given={
            FEMALE: "Αγγελική Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
            MALE: "Ανδρέας Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος",
        },
        given_endings={FEMALE: "νία ρίνα λική", MALE: "νέας ρίων λάκης"},
        surnames={
            FEMALE: "Βλάχου Καραγιάννη Μακρή Παπαδάκη Παπαδοπούλου Σαμαρά",
            MALE: "Βλάχος Καραγιάννης Μακρής Παπαδάκης Παπαδόπουλος Σαμαράς",
        },
        surname_endings={FEMALE: "δάκη νίδου", MALE: "δάκης νίδης"},
        consonants="βγδθκλμνπρτφ",
        vowels="αειο",
    ),
}

GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given.items()
    for name in names.split()
}

# Final letters that indicate a female given name, or a female surname in Cyrillic or Greek.
_FEMALE_ENDINGS = tuple("aаяαάηήυ")


def detect_script(name: str) -> ScriptNames:
    """Return the name lists for the first letter's script, falling back to Latin if unsupported."""
    return SCRIPTS.get(
        unicodedata.name(name[0], "").partition(" ")[0], SCRIPTS["LATIN"]
    )


def infer_gender_from_suffix(name: str) -> str:
    return FEMALE if name.lower().endswith(_FEMALE_ENDINGS) else MALE
