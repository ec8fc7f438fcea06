"""Enums for the booking app's status and type codes."""

from enum import IntEnum


class OrderStatus(IntEnum):
    CHARGING = 0
    FINISHED = 1
    WAITING = 2
    CANCELLED = 3
    ABNORMAL = 4


class FinishType(IntEnum):
    USER = 0
    TARGET = 1
    BALANCE = 2
    TIMEOUT = 3
    ADMIN = 4
    FAULT = 5


class TargetType(IntEnum):
    NONE = 0
    ENERGY = 1
    AMOUNT = 2
    MINUTES = 3


class PileStatus(IntEnum):
    IDLE = 0
    BUSY = 1
    FAULT = 2


class UserStatus(IntEnum):
    NORMAL = 0
    FROZEN = 1


class ReservationKind(IntEnum):
    QUEUE = 0
    APPOINTMENT = 1


class ReservationStatus(IntEnum):
    ACTIVE = 0
    ASSIGNED = 1
    CANCELLED = 2
    EXPIRED = 3
    FULFILLED = 4


class Band(IntEnum):
    VALLEY = 0
    FLAT = 1
    PEAK = 2


def labels(enum_cls: type[IntEnum]) -> list[str]:
    """Return the enum's lowercase member names in definition order, which matches their value order."""
    return [member.name.lower() for member in enum_cls]
