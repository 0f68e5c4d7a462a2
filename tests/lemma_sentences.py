"""Synthetic review sentences, each with one word annotated with its expected lemma in context."""

import re

ANNOTATED_SENTENCES = """
The app keeps [freezing freeze] on the home screen
It stopped [responding respond] after the update
My phone started [overheating overheat] yesterday
The transfer kept [failing fail] all morning
Stop [annoying annoy] customers with adverts
The menus keep [confusing confuse] people
Please stop [misleading mislead] users about fees
I am [trying try] to reset my password
They are [charging charge] me twice
We have been [asking ask] for dark mode
Thanks for [fixing fix] the login
After [updating update] it, nothing opens
I gave up [calling call] the branch
It is not [showing show] my balance
Why is the app [closing close] by itself
Support is [ignoring ignore] us
I love [using use] the new design
It crashes when [sending send] money
The payment is [failing fail] again
This version is [crashing crash] every hour
I [booked book] a visit online
They [blocked block] my card
The bank [charged charge] a hidden fee
It has [improved improve] a lot
He [disappointed disappoint] me
We [left leave] the branch at noon
I [saw see] an error twice
She [lost lose] her savings
The money was [taken take] twice
It [froze freeze] during a payment
The [setting setting] is hard to find
A [warning warning] appears at every start
My [rating rating] is one star
The [pricing pricing] is unfair
Your [marketing marketing] promises too much
Mobile [banking banking] is easy now
The [opening opening] of an account took a week
I had a [meeting meeting] with the manager
Their [billing billing] page is blank
The [spelling spelling] of my name is wrong
It needs better [branding branding]
There was no [warning warning] at all
Good [training training] would help the staff
The [ratings rating] are fake
My [savings saving] are gone
The button on the [left left] does nothing
The new layout is [confusing confusing]
What an [amazing amazing] app
Very [disappointing disappointing] service
The adverts are so [annoying annoying]
My transfer is still [pending pending]
I am [satisfied satisfied] with it
The design looks [outdated outdated]
It is too [complicated complicated] for my parents
I am very [disappointed disappointed]
It is really [tiring tiring]
This is the [worst bad] bank
Both [branches branch] were shut
It supports three [currencies currency]
It [works work] well
"""

# Held out for model evaluation. Do not tune rules or word lists on these sentences.
HELD_OUT = """
The spinner keeps [turning turn] forever
It began [rejecting reject] my fingerprint
I am [paying pay] for nothing
They were [testing test] a new feature
Thank you for [answering answer] quickly
Before [installing install] it, read the comments
Nobody is [helping help] customers
I spent an hour [typing type] the same code
It logs me out while [checking check] the balance
The bank is [hiding hide] its fees
I was [shopping shop] when it went down
Try [clearing clear] the cache
We [opened open] two accounts
It [deducted deduct] the amount twice
The agent [replied reply] after a week
My card was [declined decline] abroad
She [cancelled cancel] the order
They [removed remove] the best feature
I [bought buy] airtime in seconds
The code never [arrived arrive]
The [building building] was closed
A [booking booking] takes five steps
Their [lending lending] rates are high
The [wording wording] of the error is unclear
Online [shopping shopping] is simple with this card
My [spending spending] chart is empty
It gives me a bad [feeling feeling]
The [timing timing] of the alerts is off
There is too much [advertising advertising]
The [recording recording] was cut short
The colours are very [pleasing pleasing]
What a [shocking shocking] fee
I am so [worried worried] about my money
The options are quite [limited limited]
It is an [embarrassing embarrassing] bug
The [charges charge] are too high
All my [receipts receipt] vanished
It [crashes crash] at night
Two [beneficiaries beneficiary] are missing
The old version was [easier easy]
"""

_ANNOTATION_PATTERN = re.compile(r"\[(\w+) (\w+)\]")


def _parse_lemma_annotations(annotated_text: str) -> dict[str, tuple[str, str]]:
    """Map each sentence, with its annotation stripped, to its ``(word, lemma)`` pair."""
    lines = annotated_text.strip().split("\n")
    return {
        _ANNOTATION_PATTERN.sub(r"\1", line): _ANNOTATION_PATTERN.search(line).groups()
        for line in lines
    }


BASE_FORMS = _parse_lemma_annotations(ANNOTATED_SENTENCES)
HELD_OUT_BASE_FORMS = _parse_lemma_annotations(HELD_OUT)
