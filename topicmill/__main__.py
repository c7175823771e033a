from topicmill.cli import main

main()
