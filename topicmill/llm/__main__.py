from topicmill.cli import main
from topicmill.llm.jobs import COMMANDS

main(jobs=COMMANDS)
