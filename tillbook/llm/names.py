"""Reference data for detecting and replacing personal names, by script and gender."""

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names that are not also everyday words.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima Hannah Isabel Jane
        Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria Marie Mary Olivia Patricia Priya Sarah Sophie
        Susan Ursula
    """.split(),
    (
        "LATIN",
        MALE,
    ): """
        Ahmed Andrew Antonio Carlos Charles Christopher Daniel David François George Hans Jacques James Javier John
        José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas
        William Wolfgang
    """.split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("GREEK", MALE): "Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys("Frau Madame Miss Mme Mrs Ms Señora Sra Госпожа".split(), FEMALE),
    **dict.fromkeys("Herr Monsieur Mr Señor Sir Sr Господин".split(), MALE),
    **dict.fromkeys("Dr Mx Prof".split(), UNKNOWN),
}

# Family name suffixes that indicate gender. A surrogate keeps the suffix and replaces the stem.
GENDERED_ENDINGS = (
    "ова",
    "ов",
    "ева",
    "ев",
    "ина",
    "ин",
    "ская",
    "ский",
    "ου",
    "ος",
    "ová",
    "ska",
    "ski",
)

# Per script: consonants, vowels, and the suffix of a synthetic given name for each gender.
LETTERS = {
    "LATIN": ("bdfghklmnprstvz", "aeiou", {FEMALE: "na", MALE: "rd", UNKNOWN: "n"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {FEMALE: "на", MALE: "мир", UNKNOWN: "н"}),
    "GREEK": ("βγδζθκλμνπρτφ", "αειο", {FEMALE: "να", MALE: "λος", UNKNOWN: "ν"}),
}
