"""An MQTT client for tests that writes down each call it gets, in one file per client."""

import json
import os
import sys
import uuid

from pyspark import cloudpickle


class Recorder:
    def __init__(self, folder):
        os.makedirs(folder, exist_ok=True)
        self.file = os.path.join(folder, uuid.uuid4().hex)

    def note(self, *call):
        with open(self.file, "a", encoding="utf-8") as file:
            file.write(json.dumps(call) + "\n")

    def connect(self):
        self.note("connect")

    def publish(self, topic, payload, qos, retain):
        self.note("publish", topic, payload.decode("utf-8"), qos, retain)

    def disconnect(self):
        self.note("disconnect")


class RecorderFactory:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return Recorder(self.folder)


def calls_of_clients(folder):
    """The calls of each client in order."""
    return [[tuple(json.loads(line)) for line in open(os.path.join(folder, name), encoding="utf-8")] for name in os.listdir(folder)]


# Spark's workers do not find the tests' modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
