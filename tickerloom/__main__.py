from tickerloom.cli import main

main()
