from fareline.llm.cli import main

main()
