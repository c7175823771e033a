"""Test the stemmers on examples taken or derived from the Snowball algorithm descriptions."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from topicmill.functions import english, spanish

ENGLISH_STEM_CASES = """
consign:consign consigned:consign consignment:consign consistency:consist consistently:consist consolation:consol
consolatory:consolatori consoles:consol consolidating:consolid consolingly:consol consonant:conson
conspicuously:conspicu conspiracy:conspiraci conspirators:conspir constable:constabl constance:constanc
knackeries:knackeri knave:knave knavish:knavish kneeled:kneel knees:knee knightly:knight knitting:knit knives:knive
caresses:caress ties:tie cries:cri gas:gas this:this gaps:gap kiwis:kiwi cry:cri by:by say:say sayings:say
luxuriated:luxuri hopping:hop hoping:hope agreed:agre feed:feed sing:sing falling:fall troubled:troubl sized:size
generously:generous generate:generat general:general communism:communism arsenal:arsenal
relational:relat conditional:condit rational:ration geology:geolog analogy:analog hopefulness:hope
sensibility:sensibl formative:format demonstrative:demonstr electrical:electr adoption:adopt opinion:opinion
controlling:control roll:roll cease:ceas rate:rate fluently:fluentli yelling:yell youth:youth enjoying:enjoy
skies:sky dying:die only:onli news:news innings:inning proceeds:proceed exceeding:exceed
dog's:dog dogs':dog 'tis:tis 's:'s newsgroup:newsgroup programer:program cyclying:cyc jugamos:jugamo
"""

SPANISH_STEM_CASES = """
chica:chic chicago:chicag chicharrones:chicharron chiquitos:chiquit chocaba:choc chequeo:cheque checar:chec
torá:tor toreándolo:tor torear:tor toreo:tore torerísima:torerisim torero:torer tormentas:torment
tornado:torn torrenciales:torrencial tórrida:torr tortillería:tortill torturadores:tortur tosió:tos
totalidad:total totalitarismo:totalitar totalmente:total tóxicos:toxic trabajábamos:trabaj
hablemos:habl hablamos:habl programando:program colombiano:colombian jugar:jug juega:jueg jueguemos:jueg
haciéndola:hac construyendo:constru construyéndolo:construyendol destruyeron:destru llegue:lleg averigüe:averigü
arqueología:arqueolog revoluciones:revolu independencia:independent comunicación:comun responsabilidad:respons
comparativamente:compar rápidamente:rapid lamentablemente:lament significativo:signific oía:oia de:de
"""


@pytest.mark.parametrize(
    ("stemmer", "pairs"),
    [(english, ENGLISH_STEM_CASES), (spanish, SPANISH_STEM_CASES)],
    ids=["english", "spanish"],
)
def test_known_stems(stemmer, pairs):
    expected = dict(pair.split(":") for pair in pairs.split())
    assert {word: stemmer.stem(word) for word in expected} == expected


@given(st.text("aeiouysdlngtr'áéíñ \n", max_size=14) | st.text().map(str.lower))
def test_stem_is_never_longer_than_input(word):
    assert len(english.stem(word)) <= len(word)
    assert len(spanish.stem(word)) <= len(word)


# One word per English suffix rule, taken from the algorithm descriptions. Expected stems are the output of all steps.
ENGLISH_RULE_CASES = """
conditional:condit valency:valenc hesitancy:hesit conformably:conform differently:differ digitizer:digit
vietnamization:vietnam relational:relat predication:predic operator:oper feudalism:feudal formality:formal
radically:radic hopefulness:hope analogously:analog callousness:callous decisiveness:decis sensitivity:sensit
sensibility:sensibl possibly:possibl apology:apolog carefully:care needlessly:needless quickly:quick
triplicate:triplic formalize:formal electricity:electr electrical:electr hopeful:hope goodness:good
demonstrative:demonstr additionally:addit operationally:oper
revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop adjustable:adjust
defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend criticism:critic
activate:activ angularity:angular homologous:homolog effective:effect bowdlerize:bowdler adoption:adopt
"""

# Spanish suffixes, keyed by what remains after stemming when the root is long enough for all regions (R1, R2, RV).
SPANISH_RULE_CASES = {
    "": """anza anzas ico ica icos icas ismo ismos able ables ible ibles ista istas oso osa osos osas amiento amientos
        imiento imientos adora ador ación adoras adores aciones ante antes ancia ancias icador icación amente ivamente
        ativamente osamente icamente adamente mente antemente ablemente iblemente idad idades abilidad icidad ividad
        iva ivo ivas ivos ativo arían erás iríais aremos iré aba ada ida ía ara iera ad ed id ase iese aste iste an
        aban ieron ando iendo ió ar er ir as ís áis asteis ados amos ábamos iésemos en es éis emos os a o á í ó e é
        arme erse irlo ándola iéndoselos árselas érselo írsela arles arnos""",
    "log": "logía logías",
    "u": "ución uciones uya uye uyan uyen uyeron uyendo uyo uyó uyas uyes uyais uyamos uyendolo",
    "ent": "encia encias",
    "g": "guen gues guéis guemos gue gué",
}


def test_every_english_suffix_rule():
    expected = dict(pair.split(":") for pair in ENGLISH_RULE_CASES.split())
    assert {word: english.stem(word) for word in expected} == expected


@pytest.mark.parametrize("left", SPANISH_RULE_CASES)
def test_every_spanish_suffix_rule(left):
    # "zumbarrap" is a synthetic root.
    suffixes = SPANISH_RULE_CASES[left].split()
    stems = {suffix: spanish.stem("zumbarrap" + suffix) for suffix in suffixes}
    assert stems == dict.fromkeys(suffixes, "zumbarrap" + left)
