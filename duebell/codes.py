"""Code values in the circulation database. Matching is case- and whitespace-sensitive."""

# record_type_code
PATRON = "p"
ITEM = "i"
BIB = "b"

# item_status_code
ON_HOLD_SHELF = ("!",)
READY_FOR_PICKUP = ("!", "#")
IN_NORMAL_USE = "-"
IN_TRANSIT = "t"

# hold_request.status
WAITING = "0"
ACTIVE_HOLD = ("b", "i", "0")

# varfield_type_code
TITLE_FIELD = "t"
BARCODE_FIELD = "b"
TEXT_NUMBER_FIELD = "o"
PREFERENCE_FIELD = "e"

# Preference field values, matched against the entire field
PREFERS_TEXT = ("t", "T")
PREFERS_VOICE = ("p", "P")

# patron_record_phone_type_id used for voice calls
VOICE_PHONE = 1

# bibs_display_order of an item's primary bib
PRIMARY_BIB = 0

# MARC field and subfield
TITLE = ("245", "a")
AUTHOR = ("100", "a")
STANDARD_NUMBER = ("020", "a")
PUBLICATION_YEAR = ("264", "c")
SUBJECT = ("650", "a")
