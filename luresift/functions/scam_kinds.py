"""Seed keywords from which ``model.kinds`` learns to classify scams by pretext."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

from luresift.functions.common import filter_strings
from luresift.functions.contacts import LINK_PATTERN

OTHER = "other"

# Keyword prefixes for each scam kind, in English, romanised Hindi, Hindi, Tamil and Telugu.
# Pretexts are listed before "otp" because any of them may end with a request for a code.
KIND_SEED_PATTERNS = {
    "kyc": r"kyc|aadhaa?r|pan card|केवाईसी|आधार|ஆதார்|ఆధార్",
    "sim_expiry": r"e?sim\b|सिम |சிம் |సిమ్",
    "courier": (
        r"parcel|courier|customs|package|shipment|consignment|delivery|पार्सल|कूरियर|चुंगी|பார்சல்|கூரியர்|சுங்க"
        r"|పార్శిల్|కొరియర్|సుంకం"
    ),
    "job": (
        r"earn\b|jobs?\b|hiring|part.time|work from home|naukri|kama[oi]|नौकरी|कमा[इए]|வேலை|சம்பாதி|ஈட்ட"
        r"|ఉద్యోగ|సంపాది|గడించ"
    ),
    "loan": r"loan|karz|लोन|ऋण|कर्ज|கடன்|రుణ|లోన్|అప్పు\P{L}",
    "investment": r"invest|crypto|bitcoin|trading|doubl[ei]|tripl[ei]|nivesh|निवेश|दोगुन|तिगुन|முதலீ|పెట్టుబడి",
    "prize": (
        r"prize|lottery|lucky|winner|jackpot|(?:you|have) won\b|inaa?m|इनाम|लॉटरी|भाग्य|பரிசு|லாட்டரி|குலுக்கல்"
        r"|బహుమతి|లాటరీ|అదృష్ట"
    ),
    "government_scheme": r"scheme|subsidy|relief fund|yojana|government|sarkar|योजना|सरकार|மானிய|அரசு|పథక|ప్రభుత్వ",
    "refund": r"refund|cashback|owed to you|overcharged|रिफंड|कैशबैक|ரீஃபண்ட்|రీఫండ్",
    "suspension": (
        r"suspend|block|deactivat|disconnect|freez|frozen|lock|arrear|cut off|bakaya|band ho|बकाय|बंद हो|रोक दि|ब्लॉक"
        r"|முடங்|முடக்க|துண்டிக்க|బకాయి|నిలిపి|నిలిచి|ఆగిపో|బ్లాక్"
    ),
    "bank_alert": (
        r"unauthori[sz]ed|suspicious|debited|withdrawn|out of your.{0,40}(?:a/c|account)|अनधिकृत|संदिग्ध"
        r"|சந்தேக|అనుమానాస్పద"
    ),
    "social_engineering": (
        r"gift card|by mistake|accidentally|return it|new number|emergency|galti se|भूल से|गलती से|தவறுதலாக|పొరపాటున"
    ),
    "otp": r"otp|pin\b|cvv|password|ओटीपी|पिन|गुप्त अंक|ரகசிய எண்|கடவு|ఓటీపీ|పిన్|రహస్య సంఖ్య",
}
PRETEXTS = [kind for kind in KIND_SEED_PATTERNS if kind != "otp"]


def match_scam_kinds(text: Column) -> Column:
    """Return the matching scam kinds in ``KIND_SEED_PATTERNS`` order. Expects text normalized by ``wording``."""
    return filter_strings(
        (text.rlike(rf"(?<![\p{{L}}\p{{M}}])(?:{pattern})"), kind)
        for kind, pattern in KIND_SEED_PATTERNS.items()
    )


def wording(text: Column) -> Column:
    """Lowercase ``text`` and remove links and the invisible characters used to evade filters."""
    return lower(regexp_replace(regexp_replace(text, LINK_PATTERN, " "), r"\p{Cf}", ""))
