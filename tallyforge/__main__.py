from tallyforge.cli import main

main()
