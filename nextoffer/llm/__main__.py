from nextoffer.llm.cli import main

main()
