"""Common abusive words and phrases that seed the toxicity labelling functions. A trailing ``*`` marks a stem."""

LEXICONS = {
    "stupidity": "cretin* dimwit* dumb dumbass* halfwit* idiot* imbecil* moron* nitwit* stupid*",
    "contempt": "clown clowns loser losers lowlife* pathetic scum* trash vermin worthless",
    "disgust": "despicable disgusting filthy loathsome repulsive revolting sickening",
    "profanity": "asshole* bastard* bitch* bullshit* cunt* dickhead* fuck* motherfuck* shit shitty slut* whore*",
    "foreign_insults": "arschloch connard* connasse* dummkopf estúpid* gilipollas imbécil* pendej* salaud* vollidiot*",
}

# RE2 patterns matched against the raw text.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?(?:fool|idiot|jerk|liar|loser|moron|pig)s?\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:beat|destroy|hurt|kill|shoot) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|get lost|kill yourself|nobody likes you|screw you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}
