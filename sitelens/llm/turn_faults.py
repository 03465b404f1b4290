"""Faulty turns of conversations and their repair at the least cost.

Each turn is reduced to one symbol for its role and fault, each conversation to
the string of its symbols. Strings that end alike share the nodes of one
automaton that is read from the end: a node knows, for every state of the role
grammar, the least cost from there to the end of the conversation and the edits
that begin it. Nodes with the same edits and costs are one node, so there are
few of them however many conversations there are and however long they get.
"""

from __future__ import annotations

from array import array

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.batches import map_batches
from sitelens.llm.storage import stored

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; keeping a turn costs nothing
SYMBOLS = "suaoSUAO1234"  # system, user, assistant, other: sound, cut off, to be deleted
BLANKS = " \t\n\x0b\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired turns so far end in
NEVER = 1 << 40


class EndAutomaton:
    """Least repairs of symbol strings, shared by all strings that end alike.

    The repaired roles are nothing, or an optional system turn and then pairs of
    user and assistant. Among edits of equal cost those come first whose
    initials (delete, insert, keep, rerole) are least in ASCII order. Given the
    state and the initial, the next state follows, so comparing costs and one
    initial is enough.
    """

    def __init__(self):
        self.nodes: list[tuple] = []  # per state: (cost above the node's least, edits, next state)
        self.number: dict[tuple, int] = {}
        self.steps: dict[tuple[str, int], tuple[int, int]] = {}
        ends = [(0, "", "", START), (NEVER, "", "", SYSTEM), (NEVER, "", "", USER),
                (0, "", "", ASSISTANT)]
        self.end, _ = self._node(ends)

    def _node(self, best: list[tuple]) -> tuple[int, int]:
        """Allow empty turns before a step and give the node its number and least cost."""
        def opened(at: int, role: str, after: tuple) -> tuple:
            return min(best[at], (INSERT + after[0], "I", role + after[2], after[3]))

        user = opened(USER, "a", best[ASSISTANT])
        assistant = opened(ASSISTANT, "u", best[USER])
        best = [opened(START, "u", user), opened(SYSTEM, "u", user), user, assistant]
        least = min(cost for cost, *_ in best)
        node = tuple((cost - least, edits, to) for cost, _, edits, to in best)
        if node not in self.number:
            self.number[node] = len(self.nodes)
            self.nodes.append(node)
        return self.number[node], least

    def before(self, symbol: str, node: int) -> tuple[int, int]:
        """The node for one more turn in front of ``node``, and its added least cost."""
        if (symbol, node) not in self.steps:
            fault, role = divmod(SYMBOLS.index(symbol), 4)
            cut, after, best = CUT_OFF * (fault == 1), self.nodes[node], []
            for state in range(4):
                moves = [(DELETE + after[state][0], "D", "D", state)]
                if fault < 2:
                    to = ASSISTANT if state == USER else USER
                    moves.append((REROLE + cut + after[to][0], "R", "UA"[to - USER], to))
                    if (role, state) == (0, START):
                        moves.append((cut + after[SYSTEM][0], "K", "K", SYSTEM))
                    elif role in (1, 2) and role == to - 1:
                        moves.append((cut + after[to][0], "K", "K", to))
                best.append(min(moves))
            self.steps[symbol, node] = self._node(best)
        return self.steps[symbol, node]

    def repairs(self, signatures):
        """Cost and edits of each signature; those that end alike come together.

        Edits hold one word per turn: ``K`` kept, ``D`` deleted, ``U`` or ``A``
        given that role; ``u`` and ``a`` are empty turns put in before or after.
        """
        path, costs, last = array("i", [self.end]), array("q", [0]), ""
        for signature in signatures:
            shared = 0
            for mine, theirs in zip(reversed(signature), reversed(last)):
                if mine != theirs:
                    break
                shared += 1
            del path[shared + 1:], costs[shared + 1:]
            for at in range(len(signature) - shared - 1, -1, -1):
                node, more = self.before(signature[at], path[-1])
                path.append(node)
                costs.append(costs[-1] + more)
            state, edits = START, []
            for node in reversed(path):
                _, edit, to = self.nodes[node][state]
                edits.append(edit)
                state = to
            tail = edits.pop()
            if edits:
                edits[-1] += tail
            yield costs[-1] + self.nodes[path[-1]][START][0], ",".join(edits)
            last = signature


def _symbol(role: Column, blank: Column, repeat: Column, cut: Column) -> Column:
    kind = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left(role, F.lit(1))), F.lit(0)), F.lit(4))
    kind = F.when(F.length(role) == 0, 4).otherwise(kind)
    fault = F.when(blank | repeat, 8).when(cut, 4).otherwise(0)
    return F.substring(F.lit(SYMBOLS), kind + fault, F.lit(1))


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every turn in its place with its faults.

    Adds ``blank`` (no visible character), ``duplicate`` (role and text were
    seen earlier in the conversation), ``cut_off`` (does not end in ``.``, ``!``
    or ``?``), of which only the first that holds is true, ``symbol`` and
    ``at``, a number that grows along each conversation. Turns are dealt to
    tasks by their order, so a long conversation is spread over many.
    """
    rows = turns.select(F.col("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    same = ["conv_id", "role", "text"]
    rows = rows.groupBy(*same, "turn").agg(F.count("*").alias("copies"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    seen = (rows.groupBy(*same).agg(F.min(place).alias("first"), F.count("*").alias("places"))
            .where("places > 1").select(*[F.col(c).alias(f"_{c}") for c in same], "first"))
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same]
    rows = (rows.join(seen, match, "left")
            .withColumn("later", F.coalesce(place > F.col("first"), F.lit(False)))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))))
    shown = F.rtrim("text", F.lit(BLANKS))
    blank = shown == ""
    repeat = ~blank & (F.col("later") | (F.col("copy") > 1))
    cut = ~blank & ~repeat & ~F.right(shown, F.lit(1)).isin(".", "!", "?")
    order = ["conv_id", "turn", "role", F.left("text", F.lit(32)), F.xxhash64("text"), "copy"]
    placed = (rows.withColumns({"blank": blank, "duplicate": repeat, "cut_off": cut,
                                "symbol": _symbol(F.col("role"), blank, repeat, cut)})
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("at", F.monotonically_increasing_id()))
    return stored(placed.select("conv_id", "turn", "role", "text", "blank", "duplicate", "cut_off",
                                "symbol", "at"), "turns")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and least repairs of conversations (``conv_id``, ``turn``, ``role``, ``text``).

    The first table has one row per conversation: ``gaps`` (turn numbers missing
    between its least and greatest), the numbers of ``blank``, ``duplicate`` and
    ``truncated`` turns and of neighbouring roles that may not follow each other
    (``illegal``), the ``cost`` of the repair and its ``audit``, the initials of
    the edits in order. The second has the repaired turns: ``conv_id``, ``at``
    and ``step`` to order them by, ``role`` and ``text``.

    Turns are taken by number, those without one first, ties by role and text.
    NULL roles and texts count as empty, turns without ``conv_id`` are one
    conversation, other columns are ignored, and an empty table gives two empty
    ones. A turn's text never leaves its row: a conversation meets in one task
    only as one symbol per turn.
    """
    c = F.col
    judged = judged_turns(turns)
    part = F.shiftrightunsigned("at", 33).alias("part")  # the task that numbered the turn
    parts = (judged.groupBy("conv_id", part)
             .agg(F.min("at").alias("low"), F.count("*").alias("turns"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "symbol"))),
                                           lambda x: x["symbol"]), "").alias("symbols")))
    parts = stored(parts.withColumn("before", F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("part")) - c("turns")), "parts")
    whole = (parts.groupBy("conv_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "symbols"))), lambda x: x["symbols"]), "")
        .alias("signature")))

    def solve(batches):
        shared = EndAutomaton()
        for batch in batches:
            signatures = batch.column("signature").to_pylist()
            found = list(shared.repairs(signatures))
            yield [batch.column("signature"), pa.array([cost for cost, _ in found], pa.int64()),
                   pa.array([edits for _, edits in found], pa.string())]

    ending = F.reverse("signature")
    distinct = (whole.select("signature").distinct().repartitionByRange(ending)
                .sortWithinPartitions(ending))
    solved = stored(map_batches(distinct, solve, "signature string, cost bigint, edits string"),
                    "repairs")
    repaired = stored(whole.join(solved, "signature"), "conversations")

    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn").cast("decimal(20,0)") - F.min("turn") + 1
                   - F.count_distinct("turn"), F.lit(0)).try_cast("bigint").alias("gaps"),
        *[F.count_if(c(fault)).alias(name) for fault, name in
          (("blank", "blank"), ("duplicate", "duplicate"), ("cut_off", "truncated"))])
    roles = F.translate("signature", SYMBOLS, "suao" * 3)
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    summary = (faults.join(repaired.withColumnRenamed("conv_id", "_conv"),
                           c("conv_id").eqNullSafe(c("_conv")))
               .select("conv_id", "gaps", "blank", "duplicate", "truncated",
                       (F.length("signature") - 1 - legal).cast("bigint").alias("illegal"), "cost",
                       F.translate("edits", "uaUA,", "IIRR").alias("audit")))

    edits = (parts.join(repaired.select(c("conv_id").alias("_conv"), "edits"),
                        c("conv_id").eqNullSafe(c("_conv")))
             .select("low", F.posexplode(F.slice(F.split("edits", ","), c("before").cast("int") + 1,
                                                 c("turns").cast("int"))).alias("place", "edit"))
             .select((c("low") + c("place")).alias("at"), "edit").where("edit <> 'D'"))
    steps = (judged.select("conv_id", "at", "role", "text").join(edits, "at")
             .select("*", F.posexplode(F.split("edit", "")).alias("step", "how"))
             .where("how <> 'D'"))
    new_role = (F.when(F.lower("how") == "u", "user").when(F.lower("how") == "a", "assistant")
                .otherwise(c("role")))
    own = c("how").isin("K", "U", "A")
    return summary, steps.select("conv_id", "at", "step", new_role.alias("role"),
                                 F.when(own, c("text")).otherwise("").alias("text"))
