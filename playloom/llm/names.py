"""Finding personal names: by broad lists of names, and by what stands around them.

A listed given name counts on its own, and so does a listed surname that is no everyday word. Capitalised words count
beside a given name, a patronymic or initials, after a title and after phrases such as "my name is".
"""

from __future__ import annotations

import re

# Given names by gender and script.
GIVEN = {
    "en m": """Aaron Abraham Adam Adrian Albert Alexander Alfred Andrew Anthony Antonio Arnold Arthur Benjamin Bernard Bradley Brandon Brian Bruce Bryan Carlos
        Charles Christian Christopher Claude Clifford Connor Craig Curtis Daniel David Dennis Derek Diego Dmitry Donald Douglas Dylan Edgar Eduardo Edward Edwin Enrique
        Ernest Ethan Eugene Fernando Francis Francisco Franklin Frederick Friedrich Gabriel Gareth Geoffrey George Gerald Gilbert Giovanni Gordon Graham Gregory Guillaume
        Günter Harold Heinrich Henry Herbert Howard Ibrahim Isaac Ivan Jacob Jacques James Jason Javier Jeffrey Jeremy Jerome Jesus Joel John Johann Johannes Jonathan Jorge
        Joseph Joshua José Juan Julian Jürgen Justin Keith Kenneth Kevin Klaus Kyle Larry Laurent Lawrence Leonard Lewis Logan Louis Luis Manuel Marcus Mario Martin
        Matthew Matthias Maurice Michael Miguel Mohammed Muhammad Nathan Nathaniel Nicholas Nicolas Norman Oliver Oscar Patrick Paul Pedro Peter Philip Philippe Phillip
        Pierre Rafael Ralph Randall Raymond Ricardo Richard Robert Roberto Rodney Roger Ronald Russell Ryan Samuel Scott Sebastian Simon Stanley Stefan Stephen Steven
        Stuart Terrence Theodore Thomas Timothy Travis Tyler Victor Vincent Vladimir Walter Wesley William Wolfgang Xavier Zachary
        Abdullah Ahmed Ali Amir Hassan Hussein Khalid Mustafa Omar Yusuf Arjun Rahul Rajesh Sanjay Vijay Hiroshi Kenji Takashi Chidi Emeka Kwame Anders Bjorn Erik Gustav Lars
        Magnus Mikael Sven Andrzej Krzysztof Marek Pavel Piotr Tomasz Alexei Andrei Boris Dmitri Igor Mikhail Nikolai Sergei Yuri""",
    "en f": """Abigail Adriana Alexandra Alice Alicia Allison Amanda Amelia Andrea Angela Anita Anna Annette Ashley Barbara Beatrice Bernadette Beverly Brenda Brittany
        Camille Carla Carmen Carol Caroline Catherine Céline Charlotte Cheryl Christina Christine Claudia Cynthia Danielle Deborah Debra Denise Diana Diane Dolores Donna
        Doris Dorothy Edith Eleanor Elena Elizabeth Ellen Emily Emma Erika Esther Evelyn Florence Frances Françoise Gabriela Gisela Gloria Hannah Heather Heidi Helen Helga
        Ingrid Irene Isabel Isabella Isabelle Jacqueline Jane Janet Janice Jasmine Jean Jennifer Jessica Joan Joanna Joyce Juanita Judith Julia Julie Karen Katherine Kathleen
        Kathryn Katrin Kelly Kimberly Laura Lauren Leslie Linda Lisa Lois Lori Louise Lucía Madison Margaret Maria María Marie Marilyn Marina Martha Mary Megan Melissa
        Michelle Mildred Monica Monika Nancy Natalia Natalie Nicole Olga Olivia Pamela Patricia Paula Petra Phyllis Rachel Rebecca Renate Rosa Samantha Sandra Sarah Sharon Shirley
        Silvia Sophia Sophie Stephanie Susan Susanne Sylvia Tamara Teresa Theresa Tiffany Tracy Ursula Valentina Valerie Vanessa Veronica Victoria Virginia Yolanda Yvonne
        Aisha Amina Fatima Khadija Layla Mariam Yasmin Zainab Anjali Deepika Lakshmi Priya Sunita Akiko Keiko Yoko Adaeze Ngozi Astrid Freya Kirsten Sigrid Agnieszka
        Katarzyna Magdalena Malgorzata Anastasia Ekaterina Irina Ksenia Ludmila Oksana Svetlana Tatiana""",
    "ru m": """Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав Вячеслав Геннадий
        Георгий Герман Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Руслан Семён
        Сергей Станислав Степан Тимофей Тимур Фёдор Эдуард Юрий Яков Ярослав""",
    "ru f": """Александра Алина Алла Анастасия Анна Антонина Валентина Валерия Варвара Вероника Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета Зинаида
        Зоя Инна Ирина Кристина Ксения Лариса Лидия Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Тамара Татьяна
        Ульяна Юлия Яна""",
}
# Names that are also everyday words or parts of them: they count only before another name.
UNSURE = set("""Amber Amy Ann Anne April Art Austin Ben Bill Bob Chris Dale Dan Dean Don Drew Eric Erin Eva Eve Faith Frank Gary Gene Glen Grace Grant Guy Hans Hope Hugo Ian Iris
    Ivy Jack Jay Jeff Jim Joe Jon Jordan Jose Josh Joy June Karl Kate Kim Kurt Lee Leo Liam Lily Luke Marc Mark Matt Max May Mia Mike Nick Noah Pat Penny Pete Ray
    Rich Rob Ron Rose Roy Ruby Ruth Sam Sean Steve Sue Ted Tim Todd Tom Tony Troy Uwe Will Zoe Вера Лев Любовь Марк Роман Слава""".split())
SURNAMES = {
    "en": """Adams Alexander Allen Alvarez Anderson Bailey Bennett Brooks Bryant Campbell Castillo Chavez Clark Coleman Collins Cooper Cruz Davis Diaz Dubois Edwards Evans Fernandez
        Fischer Flores Garcia García Gomez Gonzales Gonzalez González Griffin Gutierrez Hamilton Harris Harrison Henderson Hernandez Hernández Hoffmann Howard Hughes Jackson Jenkins
        Jiménez Jimenez Johnson Jones Kowalski Lefebvre López Lopez Martinez Martínez McDonald Mendoza Meyer Miller Mitchell Moreau Morales Morgan Morris Müller Murphy Myers Nelson
        Nguyen O'Brien Ortiz Patel Patterson Perez Pérez Peterson Phillips Powell Ramirez Ramos Reynolds Richardson Rivera Roberts Robertson Robinson Rodriguez Rodríguez Rogers
        Romero Ruiz Russo Sanchez Sánchez Sanders Schmidt Schneider Schulz Simmons Smith Stewart Sullivan Taylor Thompson Torres Vasquez Wagner Walker Washington Watson Weber
        Wilson Wright""",
    "ru": " ".join(f"{n} {n}а" for n in """Алексеев Андреев Антонов Белов Борисов Васильев Волков Воробьев Голубев Григорьев Егоров Жуков Зайцев Захаров Иванов Ильин Киселев Козлов
        Комаров Королев Кузнецов Кузьмин Лебедев Макаров Медведев Михайлов Морозов Никитин Николаев Новиков Орлов Павлов Петров Попов Романов Семенов Сергеев Смирнов Соколов
        Соловьев Сорокин Степанов Тарасов Федоров Филиппов Фролов Яковлев""".split()),
}
# Places and everyday words among the listed names.
UNSURE |= set("Brooks Clark Cooper Cruz Hamilton Jackson Miller Morales Washington Walker Flores Virginia Florence Jesus Victoria".split())
_NOT_NAMES = set("""The And Or But Is Was Are Were Has Had Have Will Would Can Could Said Says Then When Who With From For In On At To Of By If As It He She We You They This That I
    Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August September October November December
    Street Road Avenue University College School Hospital Church County City Island River Park Prize Award Company Inc Ltd Corp
    Der Die Das Und Ist Le La Les Et Est El Los Las Es И А Но Он Она Это Что Как В На С По Из Для Если Когда Улица Область""".split())

_WORD = r"(?:[DO]['’]|Mc|Mac|Le|De)?[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+"
_LINK = r"(?:[  -]|\ (?:[A-ZА-ЯЁ]\.\ ?){1,2}|\ (?:van\ der|van\ den|van|von|de\ la|de|del|di|da|bin|al)\ )"
_RUN = re.compile(rf"(?<!\w){_WORD}(?!\w)(?:{_LINK}{_WORD}(?!\w))*")
_PART = re.compile(_WORD)
_TITLES = set("Mr Mrs Ms Miss Dr Prof Professor Sir Herr Frau Monsieur Madame Señor Señora Don Doña Господин Госпожа Товарищ".split())
_BEFORE = re.compile(r"(?:\b(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme)\.|\b(?i:my name is|(?:first |last |full |sur)?name:|signed by|ich heiße|mein name ist|je m['’]appelle|me llamo"
                     r"|mi nombre es|меня зовут|имя:|фамилия:|г-н|г-жа|господин|госпожа))[  ]*$")
_INITIALS = re.compile(r"(?<!\w)(?:[A-ZА-ЯЁ]\. ?){1,3}$")
_PATRONYMIC = re.compile(r"[А-ЯЁ][а-яё]+(?:ович|евич|ьич|овн|евн|иничн)(?:а|у|ем|ой|е|ы)?$")
_RUSSIAN = re.compile(r"[А-ЯЁ][а-яё]+(?:ов|ев|ёв|ин|ын|ский|цкий|ская|цкая|енко)(?:а|у|ым|ой|е)?$")


def _case_forms(name: str) -> list[str]:
    """A Russian given name in its cases, the first one as it stands."""
    if name[-2:] == "ия":
        return [name, name[:-1] + "и", name[:-1] + "ю", name[:-1] + "ей"]
    if name[-1] in "ая":
        soft = name[-1] == "я"
        return [name, name[:-1] + ("и" if soft or name[-2] in "гкх" else "ы"), name[:-1] + ("ю" if soft else "у"), name[:-1] + ("ей" if soft else "ой"), name[:-1] + "е"]
    stem, soft = (name[:-1], True) if name[-1] in "йь" else ({"Павел": "Павл", "Пётр": "Петр"}.get(name, name), False)
    return [name, stem + ("я" if soft else "а"), stem + ("ю" if soft else "у"), stem + ("ем" if soft else "ом"), stem + ("и" if stem[-1] == "и" else "е")]


def name_groups() -> list[dict[str, str]]:
    """Listed names that can stand for each other, each with its basic form: of one gender, script, declension and case,
    or surnames of one script and gender. No name is in two groups."""
    given = {kind: names.split() for kind, names in GIVEN.items()}
    russian = SURNAMES["ru"].split()
    groups = [{n: n for n in names} for names in (given["en m"], given["en f"], SURNAMES["en"].split(), russian[::2], russian[1::2])]
    declined = [[_case_forms(n) for n in names] for names in (
        given["ru m"], [n for n in given["ru f"] if n[-2:] == "ия"], [n for n in given["ru f"] if n[-2:] != "ия"])]
    for case in range(5):  # basic forms of all names before any other case
        groups += [{forms[case]: forms[0] for forms in names if len(forms) > case} for names in declined]
    seen = set()
    for group in groups:
        for name in seen & group.keys():
            del group[name]
        seen |= group.keys()
    return [g for g in groups if g]


_GIVEN = {form for script, names in GIVEN.items() for n in names.split() for form in (_case_forms(n) if script[:2] == "ru" else [n])}
_SURNAMES = {n for names in SURNAMES.values() for n in names.split()}


def find_names(text: str) -> list[tuple[int, int]]:
    """Start and end of every word of a personal name, in order."""
    found = []
    for run in _RUN.finditer(text):
        at = run.start()
        parts = [(m[0], at + m.start(), at + m.end()) for m in _PART.finditer(run[0])]
        words = [p[0] for p in parts]
        is_name = [w not in UNSURE and (w in _GIVEN or w in _SURNAMES) or bool(_PATRONYMIC.match(w)) for w in words]
        # Words after which a surname, or one more given name, may follow.
        leads = [w not in UNSURE and w in _GIVEN or bool(_PATRONYMIC.match(w)) for w in words]
        before = text[max(0, at - 24):at]
        if before.endswith((" ", ".", "\xa0")) and words[0] not in _NOT_NAMES:
            if _BEFORE.search(before):
                is_name[0] = leads[0] = True
            elif (words[0] in _SURNAMES or _RUSSIAN.match(words[0])) and _INITIALS.search(before):
                is_name[0] = True
        for i, word in enumerate(words):
            after = words[i + 1] if i + 1 < len(words) else ""
            if word in _TITLES:
                is_name[i] = False
                if after and after not in _NOT_NAMES:
                    is_name[i + 1] = leads[i + 1] = True
            elif i and leads[i - 1] and word not in _NOT_NAMES:
                is_name[i] = True
            elif word in UNSURE and after in _SURNAMES:
                is_name[i] = leads[i] = True
            elif after and (_PATRONYMIC.match(after) or _RUSSIAN.match(word) and after in _GIVEN):
                is_name[i] = True
        found += [(start, end) for (_, start, end), yes in zip(parts, is_name) if yes]
    return found
